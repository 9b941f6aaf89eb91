-- rule_query is equal in value; its key order is free.
WITH loaded AS (FROM {{rule_table_reload}})
SELECT rule_id, if(rule_id IN (SELECT rule_id FROM match_rules), 'replaced', 'added') AS outcome,
       * EXCLUDE (rule_id)
FROM loaded
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM match_rules ANTI JOIN loaded USING (rule_id)

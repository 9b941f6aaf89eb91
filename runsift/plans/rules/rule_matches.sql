-- Every log of log_set with each rule of rule_set that it satisfies.
WITH valid_leaves AS MATERIALIZED (FROM {{rule_leaves}} WHERE is_valid),
hits AS MATERIALIZED (FROM {{leaf_hits}}),
needs AS (
    SELECT rule_key, count(*) FILTER (clause_kind = 'must') AS musts FROM valid_leaves GROUP BY ALL),
pairs AS (
    (SELECT log_id, rule_key FROM hits JOIN needs USING (rule_key) WHERE clause_kind = 'must'
     GROUP BY log_id, rule_key, musts HAVING count(*) = musts
     UNION ALL
     SELECT log_id, rule_key FROM log_set, needs WHERE musts = 0)
    EXCEPT
    SELECT log_id, rule_key FROM hits WHERE clause_kind = 'must_not')
SELECT * EXCLUDE (rule_query) FROM pairs JOIN rule_set USING (rule_key)

WITH log_set AS (FROM run_logs), rule_set AS (SELECT rule_id AS rule_key, * FROM match_rules),
valid_leaves AS MATERIALIZED (
    FROM {{rule_leaves}} WHERE is_valid QUALIFY count(*) OVER (PARTITION BY rule_key) >= 2),
hits AS (SELECT *, true AS holds FROM {{leaf_hits}}),
trials AS (
    SELECT log_id, rule_key, clause_kind, leaf_no,
           coalesce(holds, false) = (clause_kind = 'must') AS passes
    FROM (SELECT log_id, rule_key, clause_kind, leaf_no FROM valid_leaves, log_set)
    LEFT JOIN hits USING (log_id, rule_key, clause_kind, leaf_no)),
failed AS (SELECT log_id, rule_key, count(*) FILTER (NOT passes) AS failures FROM trials GROUP BY ALL)
SELECT rule_key AS rule_id, clause_kind, leaf_no, count(*) FILTER (passes) AS pass_count,
       count(*) FILTER (NOT passes AND failures = 1) AS blocked_count,
       count(*) FILTER (failures = 0) AS match_count
FROM valid_leaves
LEFT JOIN (FROM trials JOIN failed USING (log_id, rule_key)) USING (rule_key, clause_kind, leaf_no)
GROUP BY ALL

WITH log_set AS (FROM run_logs), rule_set AS (SELECT rule_id AS rule_key, * FROM match_rules)
SELECT log_id, rule_id, priority, large_category, medium_category, match_count
FROM {{classified_logs}}

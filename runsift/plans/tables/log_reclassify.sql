WITH merged AS (FROM {{rule_table_upsert}}), log_set AS (FROM run_logs),
rule_set AS (SELECT rule_id AS rule_key, * FROM merged)
SELECT log_id, rule_id, run_logs.large_category AS old_large, run_logs.medium_category AS old_medium,
       later.large_category AS new_large, later.medium_category AS new_medium
FROM run_logs JOIN {{classified_logs}} later USING (log_id)
WHERE old_large IS DISTINCT FROM new_large OR old_medium IS DISTINCT FROM new_medium

WITH versions AS (FROM {{rule_history}}), log_set AS (FROM run_logs),
rule_set AS (
    SELECT change_id AS rule_key, versions.*, rule_query
    FROM versions JOIN rule_changes USING (change_id)),
winners AS (
    SELECT matches.* FROM {{rule_matches}} matches JOIN run_logs USING (log_id)
    WHERE valid_from <= stored_time AND (valid_to IS NULL OR stored_time < valid_to)
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY priority NULLS LAST, rule_id) = 1)
SELECT log_id, rule_id, change_id,
       if(rule_id IS NULL, logs.large_category, winners.large_category) AS large_category,
       if(rule_id IS NULL, logs.medium_category, winners.medium_category) AS medium_category,
       rule_id IS NOT NULL AND (logs.large_category IS DISTINCT FROM winners.large_category
           OR logs.medium_category IS DISTINCT FROM winners.medium_category) AS differs
FROM run_logs logs LEFT JOIN winners USING (log_id)

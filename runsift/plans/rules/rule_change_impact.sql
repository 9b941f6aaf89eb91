WITH loaded AS (FROM {{rule_table_reload}}),
later AS (
    WITH log_set AS (FROM run_logs), rule_set AS (SELECT rule_id AS rule_key, * FROM loaded)
    FROM {{classified_logs}})
SELECT earlier.large_category AS old_large, earlier.medium_category AS old_medium,
       later.large_category AS new_large, later.medium_category AS new_medium,
       count(*) AS log_count, coalesce(sum(run_sec), 0)::BIGINT AS run_sec_sum,
       count(*) FILTER (earlier.match_count > 0 AND later.match_count = 0) AS lost_count,
       count(*) FILTER (earlier.match_count = 0 AND later.match_count > 0) AS gained_count
FROM {{classify_by_priority}} earlier JOIN later USING (log_id)
GROUP BY ALL

-- The logs of log_set with the categories of their winning rule in rule_set.
WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY log_id) AS match_count FROM {{rule_matches}}
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY priority NULLS LAST, rule_id) = 1)
SELECT logs.* REPLACE (
           if(rule_id IS NULL, logs.large_category, winners.large_category) AS large_category,
           if(rule_id IS NULL, logs.medium_category, winners.medium_category) AS medium_category),
       rule_id, priority, coalesce(match_count, 0)::INTEGER AS match_count
FROM log_set logs LEFT JOIN winners USING (log_id)

WITH matches AS (
    SELECT rule_id, stored_time, count(*) OVER (PARTITION BY log_id) AS rivals,
           row_number() OVER (PARTITION BY log_id ORDER BY priority NULLS LAST, rule_id) AS place
    FROM {{percolate}} JOIN run_logs USING (log_id))
SELECT rule_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN count(place) = 0 THEN 'dead'
            WHEN min(place) > 1 THEN 'shadowed' ELSE 'active' END AS rule_state,
       count(place) AS match_count, count(*) FILTER (place = 1) AS win_count,
       count(*) FILTER (rivals = 1) AS sole_count, max(stored_time) AS last_match
FROM {{rule_validate}} LEFT JOIN matches USING (rule_id)
GROUP BY rule_id, is_valid

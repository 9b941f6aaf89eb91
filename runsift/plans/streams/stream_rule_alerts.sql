WITH log_set AS MATERIALIZED (FROM {{message_logs}}),
rule_set AS (SELECT rule_id AS rule_key, * FROM match_rules WHERE priority <= 20)
SELECT rule_id, time_bucket(INTERVAL 10 MINUTE, stored_time) AS slot_start, count(*) AS match_count,
       count(DISTINCT run_file) AS file_count,
       min(stored_time) AS first_match, max(stored_time) AS last_match
FROM {{rule_matches}} JOIN log_set USING (log_id) GROUP BY ALL HAVING match_count >= 3

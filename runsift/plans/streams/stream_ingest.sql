WITH log_set AS MATERIALIZED (FROM {{message_logs}}),
rule_set AS (SELECT rule_id AS rule_key, * FROM match_rules)
SELECT topic, msg_partition, msg_offset,
       run_title, run_file, _datetime, stored_time, at_timestamp, run_sec,
       large_category, medium_category, (stored_time AT TIME ZONE 'UTC')::DATE AS stored_date
FROM {{classified_logs}}

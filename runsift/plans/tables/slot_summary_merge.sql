SELECT time_bucket(INTERVAL 10 MINUTE, stored_time) AS slot_start, run_file, count(*) AS doc_count,
       count(msg_offset) AS added_count, coalesce(sum(run_sec), 0)::DOUBLE AS rank_sum
FROM (FROM run_logs UNION ALL BY NAME FROM {{message_logs}})
WHERE stored_time IS NOT NULL AND run_file IS NOT NULL GROUP BY ALL

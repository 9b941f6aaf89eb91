SELECT time_bucket(INTERVAL 10 MINUTE, stored_time) AS slot_start,
       (row_number() OVER (PARTITION BY slot_start ORDER BY count(*) DESC, run_file))::INTEGER
           AS bucket_rank,
       run_file, count(*) AS doc_count, coalesce(sum(run_sec), 0)::DOUBLE AS rank_sum
FROM run_logs WHERE stored_time IS NOT NULL AND run_file IS NOT NULL
GROUP BY slot_start, run_file QUALIFY bucket_rank <= 10

SELECT log_id, row_number() OVER (ORDER BY at_timestamp DESC NULLS LAST, log_id) AS hit_rank,
       ceil(hit_rank / 10)::BIGINT AS page_no, at_timestamp, run_title, run_file, run_sec
FROM run_logs

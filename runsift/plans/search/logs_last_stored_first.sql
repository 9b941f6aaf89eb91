SELECT log_id, stored_time, run_file FROM run_logs ORDER BY stored_time DESC NULLS LAST, log_id

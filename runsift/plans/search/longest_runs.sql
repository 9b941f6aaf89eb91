FROM run_logs ORDER BY run_sec DESC NULLS LAST, log_id LIMIT 100

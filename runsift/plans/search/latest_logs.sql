SELECT (row_number() OVER (ORDER BY _datetime DESC NULLS LAST, log_id))::INTEGER AS hit_rank, *
FROM run_logs QUALIFY hit_rank <= 10

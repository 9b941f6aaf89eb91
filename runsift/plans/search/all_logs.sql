FROM run_logs

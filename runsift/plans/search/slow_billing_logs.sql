FROM run_logs WHERE large_category = 'billing' AND run_sec >= 60

SELECT log_id, client_ip, run_file, at_timestamp, run_sec
FROM run_logs WHERE log_id NOT IN (SELECT log_id FROM {{logs_in_ip_lists}})

SELECT DISTINCT list_name, log_id, client_ip, run_file, at_timestamp
FROM run_logs JOIN ip_lists USING (client_ip) WHERE list_name IS NOT NULL

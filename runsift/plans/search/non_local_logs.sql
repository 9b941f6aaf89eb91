FROM run_logs WHERE client_ip IS NULL OR client_ip NOT IN ('192.168.0.1', '127.0.0.1')

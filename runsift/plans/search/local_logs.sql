FROM run_logs WHERE client_ip IN ('192.168.0.1', '127.0.0.1')

SELECT *, if(at_timestamp IS NULL, 1, count(*) OVER copies) AS copy_count FROM run_logs
WINDOW copies AS (PARTITION BY run_title, run_file, _datetime, at_timestamp, run_sec, client_ip)
QUALIFY at_timestamp IS NULL
     OR row_number() OVER (copies ORDER BY stored_time NULLS LAST, log_id) = 1

SELECT split_part(log_file, '/', 1) AS host_name,
       time_bucket(INTERVAL 10 MINUTE, logged_at) AS slot_start, count(*) AS entry_count,
       count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS error_count,
       error_count >= 3 AND error_count * 10 >= entry_count AS is_alert
FROM {{diag_parse}} WHERE log_level <> 'TRACE' GROUP BY host_name, slot_start

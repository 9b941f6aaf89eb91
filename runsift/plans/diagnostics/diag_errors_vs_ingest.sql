WITH logs AS (FROM run_logs WHERE at_timestamp IS NOT NULL AND stored_time IS NOT NULL),
slots AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, instant) AS slot_start,
           count(*) FILTER (kind = 'WARN') AS warn_count,
           count(*) FILTER (kind IN ('ERROR', 'FATAL')) AS error_count,
           count(*) FILTER (kind = 'shipped') AS shipped_count,
           count(*) FILTER (kind = 'stored') AS stored_count
    FROM (SELECT logged_at AS instant, log_level AS kind FROM {{diag_parse}}
          WHERE log_level IN ('WARN', 'ERROR', 'FATAL')
          UNION ALL SELECT at_timestamp, 'shipped' FROM logs
          UNION ALL SELECT stored_time, 'stored' FROM logs)
    GROUP BY ALL)
SELECT slots.*, count(log_id) AS backlog
FROM slots LEFT JOIN logs ON epoch_us(at_timestamp) < epoch_us(slot_start) + 600000000
                         AND epoch_us(stored_time) >= epoch_us(slot_start) + 600000000
GROUP BY ALL

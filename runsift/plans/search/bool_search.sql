FROM run_logs
WHERE large_category IN ('billing', 'delivery', '알림') AND run_sec BETWEEN 5 AND 600
  AND stored_time >= TIMESTAMPTZ '2021-03-30 00:20:00+00'
  AND (medium_category IS NULL OR medium_category NOT IN ('returns', 'refunds'))
  AND (client_ip IS NULL OR client_ip NOT IN ('192.168.0.1', '127.0.0.1'))

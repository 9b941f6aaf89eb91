-- The whole backlog is counted before any slot closes, so only the last slots stay open.
FROM {{stream_window_rank}}
WHERE slot_start + INTERVAL 20 MINUTE <= (
    SELECT max(stored_time) FROM run_logs WHERE run_file IS NOT NULL AND stored_time <= now())

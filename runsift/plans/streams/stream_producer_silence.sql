WITH pauses AS (
    SELECT msg_key, msg_time AS silent_from,
           lead(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_time) AS silent_until,
           epoch_us(coalesce(silent_until, max(msg_time) OVER ())) - epoch_us(msg_time) AS micros
    FROM run_messages)
SELECT msg_key, silent_from, silent_until, micros // 1000000 AS silent_sec
FROM pauses WHERE msg_key IS NOT NULL AND micros > 10800000000

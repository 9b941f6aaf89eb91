WITH lateness AS (
    SELECT *, greatest(0, max(micros) OVER (
        PARTITION BY topic, msg_partition ORDER BY msg_offset) - micros) AS late
    FROM (SELECT DISTINCT topic, msg_partition, msg_offset, epoch_us(msg_time) AS micros
          FROM run_messages))
SELECT topic, msg_partition, delay_sec,
       count(*) FILTER (late > delay_sec::BIGINT * 1000000) AS late_count,
       count(*) AS message_count, max(late) / 1000000 AS max_late_sec
FROM lateness, unnest([10, 60, 600, 3600, 86400]) delays(delay_sec)
GROUP BY ALL

WITH offsets AS (
    SELECT topic, msg_partition, msg_offset, count(*) - 1 AS extra FROM run_messages GROUP BY ALL),
runs AS (
    SELECT topic, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_offset,
           msg_offset - 1 AS last_offset, 'missing' AS finding, 0 AS extra_rows
    FROM offsets WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
    QUALIFY first_offset <= last_offset
    UNION ALL
    SELECT topic, msg_partition, min(msg_offset), max(msg_offset), 'redelivered', sum(extra)
    FROM (SELECT *, row_number() OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS n
          FROM offsets WHERE extra > 0)
    GROUP BY topic, msg_partition, msg_offset - n)
SELECT topic, msg_partition, first_offset, last_offset, finding,
       last_offset - first_offset + 1 AS offset_count, extra_rows::BIGINT AS extra_rows
FROM runs

SELECT (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date, msg_key, count(*) AS message_count,
       list_sort(list(skew))[(count(*) + 1) // 2] AS median_skew_sec,
       count(*) FILTER (skew > 300) AS ahead_count, count(*) FILTER (skew < -300) AS behind_count
FROM (SELECT *, (epoch(_datetime) + run_sec - floor(epoch(at_timestamp)))::BIGINT AS skew
      FROM {{message_logs}} WHERE run_sec BETWEEN 0 AND 604800)
WHERE skew IS NOT NULL GROUP BY ALL

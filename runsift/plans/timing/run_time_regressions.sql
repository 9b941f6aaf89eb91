WITH days AS (
    SELECT run_file, (stored_time AT TIME ZONE 'UTC')::DATE AS stored_date, count(*) AS day_count,
           list_sort(list(run_sec)) AS seconds
    FROM run_logs WHERE run_sec >= 0 GROUP BY ALL),
bases AS (
    SELECT run_file, today.stored_date, list_sort(flatten(list(earlier.seconds))) AS base
    FROM days today JOIN days earlier USING (run_file)
    WHERE today.stored_date - earlier.stored_date BETWEEN 1 AND 7 GROUP BY ALL)
SELECT run_file, stored_date, day_count, seconds[(day_count + 1) // 2] AS day_median,
       len(base) AS base_count, base[(len(base) + 1) // 2] AS base_median,
       day_median / greatest(base_median, 1) AS slowdown
FROM days JOIN bases USING (run_file, stored_date)
WHERE day_count >= 3 AND base_count >= 10 AND slowdown >= 2

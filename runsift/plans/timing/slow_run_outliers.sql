WITH files AS (
    SELECT run_file, count(*) AS n, list_sort(list(run_sec)) AS seconds FROM run_logs
    WHERE run_sec >= 0 GROUP BY ALL HAVING n >= 20),
limits AS (
    SELECT run_file, seconds[(n + 3) // 4] AS q1_sec, seconds[(n + 1) // 2] AS median_sec,
           seconds[(3 * n + 3) // 4] AS q3_sec,
           q3_sec + 3 * greatest(1, q3_sec - q1_sec)::BIGINT AS limit_sec
    FROM files)
SELECT log_id, run_file, run_sec, q1_sec, median_sec, q3_sec, limit_sec
FROM run_logs JOIN limits USING (run_file) WHERE run_sec > limit_sec

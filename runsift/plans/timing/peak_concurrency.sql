WITH runs AS (
    SELECT scope_name, if(scope_name = 'file', run_file, NULL) AS run_file,
           floor(epoch(_datetime))::BIGINT AS began, run_sec
    FROM run_logs, unnest(['all', 'file']) scopes(scope_name)
    WHERE _datetime IS NOT NULL AND run_sec BETWEEN 1 AND 604800
      AND (scope_name = 'all' OR run_logs.run_file IS NOT NULL)),
sweep AS (
    SELECT *, sum(change) OVER in_time AS active, lead(instant) OVER in_time - instant AS lasts
    FROM (SELECT scope_name, run_file, unnest([began, began + run_sec]) AS instant,
                 unnest([1, -1]) AS change FROM runs)
    WINDOW in_time AS (PARTITION BY scope_name, run_file ORDER BY instant))
SELECT scope_name, run_file, count(*) // 2 AS run_count, max(active)::BIGINT AS peak_runs,
       to_timestamp(first(instant ORDER BY active DESC, instant)) AS peak_at,
       sum(if(active >= 2, lasts, 0))::BIGINT AS overlap_sec
FROM sweep GROUP BY ALL

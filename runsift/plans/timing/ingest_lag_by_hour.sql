WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, stored_time) AS hour_start, count(*) AS log_count,
           list_sort(list((floor(epoch(stored_time)) - floor(epoch(at_timestamp)))::BIGINT)) AS lags
    FROM run_logs WHERE stored_time IS NOT NULL AND at_timestamp IS NOT NULL GROUP BY ALL)
SELECT hour_start, log_count, len([seconds FOR seconds IN lags IF seconds < 0]) AS negative_count,
       lags[(50 * log_count + 99) // 100] AS lag_p50, lags[(95 * log_count + 99) // 100] AS lag_p95,
       lags[(99 * log_count + 99) // 100] AS lag_p99, lags[-1] AS lag_max
FROM hours

WITH logs AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, stored_time) AS stored_hour FROM run_logs
    WHERE stored_time IS NOT NULL),
grid AS (
    FROM (SELECT unnest(generate_series(min(stored_hour), max(stored_hour), INTERVAL 1 HOUR))
              AS hour_start FROM logs),
         (SELECT DISTINCT large_category FROM logs))
SELECT hour_start, grid.large_category, count(log_id) AS doc_count,
       coalesce(sum(run_sec), 0)::DOUBLE AS rank_sum,
       (sum(count(log_id)) OVER (
           PARTITION BY grid.large_category ORDER BY hour_start ROWS 23 PRECEDING))::BIGINT
           AS trailing_count
FROM grid LEFT JOIN logs
    ON stored_hour = hour_start AND logs.large_category IS NOT DISTINCT FROM grid.large_category
GROUP BY hour_start, grid.large_category

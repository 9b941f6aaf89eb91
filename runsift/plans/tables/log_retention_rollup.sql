WITH logs AS (SELECT *, (stored_time AT TIME ZONE 'UTC')::DATE AS stored_date FROM run_logs)
SELECT stored_date, run_file, large_category, medium_category, count(*) AS doc_count,
       count(run_sec) AS timed_count, coalesce(sum(run_sec), 0)::BIGINT AS run_sec_sum,
       max(run_sec) AS run_sec_max
FROM logs WHERE stored_date < (SELECT max(stored_date) - 6 FROM logs) GROUP BY ALL

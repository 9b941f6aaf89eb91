SELECT (stored_time AT TIME ZONE 'UTC')::DATE AS stored_date, count(*) AS rows_before,
       count(*) FILTER (goes) AS rows_deleted, count(*) FILTER (goes IS NOT true) AS rows_after,
       coalesce(sum(run_sec) FILTER (goes IS NOT true), 0)::BIGINT AS run_sec_after
FROM (SELECT *, client_ip IN ('192.168.0.1', '127.0.0.1')
                AND stored_time <= TIMESTAMPTZ '2021-03-30 00:29:59+00' AS goes FROM run_logs)
GROUP BY ALL

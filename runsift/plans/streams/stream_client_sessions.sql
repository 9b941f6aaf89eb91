WITH runs AS (
    SELECT *, epoch_us(at_timestamp) - lag(epoch_us(at_timestamp)) OVER (
        PARTITION BY client_ip ORDER BY at_timestamp, log_id) > 1800000000 AS opens
    FROM run_logs WHERE at_timestamp IS NOT NULL AND client_ip NOT IN ('192.168.0.1', '127.0.0.1'))
SELECT client_ip, min(at_timestamp) AS session_start, max(at_timestamp) AS session_end,
       count(*) AS run_count, count(DISTINCT run_file) AS file_count,
       coalesce(sum(run_sec), 0)::BIGINT AS run_sec_sum,
       first(run_file ORDER BY at_timestamp, log_id) AS first_file
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_ip ORDER BY at_timestamp, log_id)
          AS session_no FROM runs)
GROUP BY client_ip, session_no

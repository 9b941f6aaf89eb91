WITH gaps AS (
    SELECT client_ip, run_file, gap_end,
           lag(gap_end) OVER (PARTITION BY client_ip, run_file ORDER BY gap_end) AS gap_start,
           (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap
    FROM (SELECT DISTINCT client_ip, run_file, date_trunc('second', _datetime) AS gap_end
          FROM run_logs WHERE _datetime IS NOT NULL)
    QUALIFY gap IS NOT NULL),
periods AS (
    SELECT client_ip, run_file, list_sort(list(gap))[(count(*) + 1) // 2] AS period_sec
    FROM gaps GROUP BY ALL HAVING count(*) >= 20 AND period_sec >= 60)
SELECT client_ip, run_file, gap_start, gap_end, period_sec,
       floor(gap / period_sec + 0.5)::BIGINT - 1 AS missed_runs
FROM gaps JOIN periods USING (client_ip, run_file)
WINDOW series AS (PARTITION BY client_ip, run_file)
QUALIFY gap > 1.5 * period_sec
    AND 10 * count(*) FILTER (10 * abs(gap - period_sec) <= period_sec) OVER series
        >= 7 * count(*) OVER series

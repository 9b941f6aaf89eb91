SELECT *, row_number() OVER by_time AS time_rank,
       row_number() OVER (ORDER BY doc_count DESC, run_file) AS count_rank,
       run_sec_sum / nullif(sum(run_sec_sum) OVER (), 0) AS time_share,
       sum(run_sec_sum) OVER by_time / nullif(sum(run_sec_sum) OVER (), 0) AS cumulative_share
FROM (SELECT run_file, count(*) AS doc_count, sum(run_sec)::BIGINT AS run_sec_sum FROM run_logs
      WHERE run_file IS NOT NULL AND run_sec BETWEEN 0 AND 604800 GROUP BY ALL)
WINDOW by_time AS (ORDER BY run_sec_sum DESC, run_file)

WITH unmatched AS (
    SELECT *, count(run_title) OVER (PARTITION BY run_file, run_title) AS title_count
    FROM (SELECT *, count(*) OVER (PARTITION BY run_file) AS log_count FROM run_logs)
    ANTI JOIN {{percolate}} USING (log_id))
SELECT run_file, row_number() OVER (ORDER BY count(*) DESC, run_file NULLS LAST) AS gap_rank,
       log_count, count(*) AS unmatched_count, coalesce(sum(run_sec), 0)::BIGINT AS unmatched_sec,
       first(run_title ORDER BY title_count DESC, run_title) AS top_title
FROM unmatched GROUP BY run_file, log_count

WITH logs AS (FROM {{saved_range_logs}}),
buckets AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, run_file))::INTEGER AS bucket_rank, run_file,
           count(*) AS doc_count, coalesce(sum(run_sec), 0)::DOUBLE AS rank_sum
    FROM logs WHERE run_file IS NOT NULL GROUP BY run_file)
SELECT *, (SELECT count(*) FROM logs) AS total_hits,
       (SELECT coalesce(sum(doc_count), 0)::BIGINT FROM buckets WHERE bucket_rank > 10) AS other_count
FROM buckets WHERE bucket_rank <= 10

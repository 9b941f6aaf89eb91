WITH cells AS (
    FROM run_logs
    UNPIVOT (bucket_key FOR field_name IN (run_title, run_file, large_category, medium_category))),
buckets AS (
    SELECT field_name,
           (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, bucket_key))::INTEGER
               AS bucket_rank,
           bucket_key, count(*) AS doc_count, coalesce(sum(run_sec), 0)::DOUBLE AS rank_sum
    FROM cells GROUP BY field_name, bucket_key)
SELECT *, count(*) OVER field AS bucket_count,
       ((SELECT count(*) FROM run_logs) - sum(doc_count) OVER field)::BIGINT AS missing_count,
       (sum(if(bucket_rank > 10, doc_count, 0)) OVER field)::BIGINT AS other_count
FROM buckets WINDOW field AS (PARTITION BY field_name)
QUALIFY bucket_rank <= 10

WITH requests AS (
    SELECT *, try_cast(range_from AS TIMESTAMP) AS low, try_cast(range_to AS TIMESTAMP) AS high
    FROM rank_requests
    WHERE group_field IN ('run_title', 'run_file', 'large_category', 'medium_category')
      AND (range_from IS NULL OR strftime(low, '%Y-%m-%d %H:%M:%S') = range_from)
      AND (range_to IS NULL OR strftime(high, '%Y-%m-%d %H:%M:%S') = range_to)
      AND (bucket_limit IS NULL OR regexp_full_match(bucket_limit, '[0-9]{1,9}'))),
hits AS (
    SELECT request_id, coalesce(try_cast(bucket_limit AS INTEGER), 10) AS size, run_sec,
           CASE group_field WHEN 'run_title' THEN run_title WHEN 'run_file' THEN run_file
                WHEN 'large_category' THEN large_category ELSE medium_category END AS bucket_key,
           count(*) OVER (PARTITION BY request_id) AS total_hits
    FROM requests JOIN run_logs ON stored_time AT TIME ZONE 'UTC'
        BETWEEN coalesce(low, '-infinity') AND coalesce(high, 'infinity'))
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, bucket_key))::INTEGER
           AS bucket_rank,
       bucket_key, count(*) AS doc_count, coalesce(sum(run_sec), 0)::DOUBLE AS rank_sum, total_hits
FROM hits WHERE bucket_key IS NOT NULL
GROUP BY request_id, size, bucket_key, total_hits
QUALIFY bucket_rank <= size

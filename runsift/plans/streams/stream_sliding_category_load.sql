SELECT time_bucket(INTERVAL 10 MINUTE, at_timestamp) - to_minutes(10 * step) AS window_start,
       large_category, count(*) AS doc_count, coalesce(sum(run_sec), 0)::BIGINT AS run_sec_sum,
       max(run_sec) AS run_sec_max
FROM {{stream_ingest}}, range(6) steps(step) WHERE at_timestamp IS NOT NULL GROUP BY ALL

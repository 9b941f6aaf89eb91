WITH large AS (
    SELECT 1 AS tree_level, large_category, count(*) AS doc_count, sum(run_sec) AS seconds,
           row_number() OVER (ORDER BY count(*) DESC, large_category) AS place,
           (SELECT count(*) FROM run_logs) AS parent_count
    FROM run_logs WHERE large_category IS NOT NULL GROUP BY large_category QUALIFY place <= 10),
medium AS (
    SELECT 2 AS tree_level, large_category, medium_category, count(*) AS doc_count,
           sum(run_sec) AS seconds, parent_count,
           row_number() OVER (PARTITION BY large_category ORDER BY count(*) DESC, medium_category)
               AS place
    FROM run_logs NATURAL JOIN (SELECT large_category, doc_count AS parent_count FROM large)
    WHERE medium_category IS NOT NULL
    GROUP BY large_category, medium_category, parent_count QUALIFY place <= 10),
files AS (
    SELECT 3 AS tree_level, large_category, medium_category, run_file, count(*) AS doc_count,
           sum(run_sec) AS seconds, parent_count,
           row_number() OVER (
               PARTITION BY large_category, medium_category ORDER BY count(*) DESC, run_file) AS place
    FROM run_logs
    NATURAL JOIN (SELECT large_category, medium_category, doc_count AS parent_count FROM medium)
    WHERE run_file IS NOT NULL
    GROUP BY large_category, medium_category, run_file, parent_count QUALIFY place <= 10)
SELECT tree_level, large_category, medium_category, run_file, place::INTEGER AS bucket_rank,
       doc_count, coalesce(seconds, 0)::DOUBLE AS rank_sum, doc_count / parent_count AS parent_share
FROM (FROM large UNION ALL BY NAME FROM medium UNION ALL BY NAME FROM files)

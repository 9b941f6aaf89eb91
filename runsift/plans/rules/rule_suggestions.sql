SELECT run_file, large_category, medium_category, count(*) AS support_count,
       (sum(count(*)) OVER (PARTITION BY run_file))::BIGINT AS labelled_count,
       support_count / labelled_count AS confidence,
       to_json({'terms': {'run_file': [run_file]}})::VARCHAR AS rule_query
FROM run_logs ANTI JOIN {{percolate}} USING (log_id)
WHERE run_file IS NOT NULL AND large_category IS NOT NULL AND medium_category IS NOT NULL
GROUP BY run_file, large_category, medium_category
QUALIFY support_count >= 3 AND support_count * 5 >= labelled_count * 4

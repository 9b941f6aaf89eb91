SELECT (SELECT count(*) FROM run_logs) AS total_hits, coalesce(max(other_count), 0) AS other_count
FROM {{keyword_facets}} WHERE field_name = 'run_file'

SELECT bucket_rank, bucket_key AS run_title, doc_count
FROM {{keyword_facets}} WHERE field_name = 'run_title'

SELECT bucket_rank, bucket_key AS medium_category, doc_count, rank_sum
FROM {{keyword_facets}} WHERE field_name = 'medium_category'

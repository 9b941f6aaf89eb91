-- rule_query is equal in value; its key order is free.
WITH uploads AS MATERIALIZED (
    WITH raw_texts AS (SELECT *, rule_doc AS doc FROM rule_uploads WHERE rule_id IS NOT NULL)
    SELECT *, json_extract(object, '/query')::VARCHAR AS rule_query FROM {{typed_documents}}
    WHERE verdict = 'accepted'),
priorities AS (
    WITH raw_values AS (
        SELECT upload_id, 'priority' AS field_name, json_extract(object, '/priority') AS value
        FROM uploads)
    SELECT upload_id, number::INTEGER AS priority FROM {{typed_values}}
    WHERE number IS NOT NULL OR value IS NULL OR value::VARCHAR IN ('null', '""')),
valid AS (
    WITH rule_set AS (SELECT upload_id AS rule_key, rule_query FROM uploads)
    SELECT rule_key FROM {{rule_leaves}} WHERE is_valid)
SELECT rule_id, upload_id, priority, large_category, medium_category, rule_query
FROM uploads JOIN priorities USING (upload_id) WHERE upload_id IN (FROM valid)
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY rule_id)

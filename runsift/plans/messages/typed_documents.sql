-- The rows of raw_texts with the verdict on their "doc" and its typed fields.
WITH objects AS MATERIALIZED (FROM {{strict_objects}}),
raw_values AS (
    SELECT text_no, field_name, json_extract(object, '/' || field_name) AS value
    FROM objects, unnest(['run_title', 'run_file', '_datetime', 'stored_time', '@timestamp',
                          'run_sec', 'large_category', 'medium_category']) fields(field_name)),
typed AS (FROM {{typed_values}}),
failures AS (
    SELECT text_no, string_agg(field_name, ',' ORDER BY field_name) AS bad_fields FROM typed
    WHERE text IS NULL AND json_type(value) <> 'NULL'
      AND NOT (field_name = 'run_sec' AND value::VARCHAR = '""')
    GROUP BY ALL),
fields AS (
    SELECT text_no,
           max(text) FILTER (field_name = 'run_title') AS run_title,
           max(text) FILTER (field_name = 'run_file') AS run_file,
           make_timestamptz(max(number) FILTER (field_name = '_datetime')) AS _datetime,
           make_timestamptz(max(number) FILTER (field_name = 'stored_time')) AS stored_time,
           make_timestamptz(max(number) FILTER (field_name = '@timestamp')) AS at_timestamp,
           (max(number) FILTER (field_name = 'run_sec'))::INTEGER AS run_sec,
           max(text) FILTER (field_name = 'large_category') AS large_category,
           max(text) FILTER (field_name = 'medium_category') AS medium_category
    FROM typed ANTI JOIN failures USING (text_no) GROUP BY ALL)
SELECT *, CASE WHEN object IS NULL THEN 'malformed' WHEN bad_fields IS NULL THEN 'accepted'
               ELSE 'ill_typed' END AS verdict
FROM objects LEFT JOIN failures USING (text_no) LEFT JOIN fields USING (text_no)

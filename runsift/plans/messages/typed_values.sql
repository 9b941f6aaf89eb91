-- The rows of raw_values with the JSON "value" of "field_name" converted to "text" and, for
-- integers and times, "number". Text is null if the value does not convert.
WITH written AS (
    SELECT *, CASE WHEN json_type(value) NOT IN ('ARRAY', 'OBJECT') THEN value ->> '$' END AS written,
           field_name IN ('run_title', 'run_file', 'large_category', 'medium_category') AS is_keyword
    FROM raw_values),
numbered AS (
    SELECT *, CASE
        WHEN field_name IN ('run_sec', 'priority')
             AND regexp_full_match(written, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(written AS DOUBLE)) AS INTEGER)
        WHEN field_name IN ('_datetime', 'stored_time')
             AND strftime(try_cast(written AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = written
          OR field_name = '@timestamp'
             AND strftime(try_cast(written AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = written
            THEN epoch_us(try_cast(written AS TIMESTAMP))
        END AS number
    FROM written)
SELECT *, CASE WHEN field_name IN ('run_sec', 'priority') THEN number::VARCHAR
               WHEN is_keyword OR number IS NOT NULL THEN written END AS text
FROM numbered

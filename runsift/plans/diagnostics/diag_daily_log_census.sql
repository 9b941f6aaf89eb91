WITH diag_lines AS (
    SELECT diag_id AS log_file, log_date, generate_subscripts(lines, 1) AS line_no,
           unnest(lines) AS line_text
    FROM (SELECT *, string_split(entry_text, chr(10)) AS lines FROM {{diag_daily_log_write}})
    WHERE diag_id IN (SELECT diag_id FROM diag_events WHERE log_level <> 'DEBUG'))
SELECT log_date, log_level, count(*) AS line_count
FROM diag_lines JOIN {{diag_parse}} USING (log_file, line_no) GROUP BY ALL

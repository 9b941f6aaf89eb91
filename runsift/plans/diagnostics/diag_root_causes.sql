WITH lines AS (
    SELECT *, regexp_extract(
        line_text, '^(Caused by: )?([A-Za-z0-9._$]*(Exception|Error))(:|$)', 2) AS named
    FROM {{entry_lines}}),
causes AS (
    SELECT log_file, entry_no, arg_max(named, line_no) AS root_cause FROM lines
    WHERE named <> '' GROUP BY ALL)
SELECT class_name, source_line, root_cause, count(*) AS entry_count,
       count(DISTINCT split_part(log_file, '/', 1)) AS host_count,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM lines LEFT JOIN causes USING (log_file, entry_no)
WHERE log_level IN ('ERROR', 'FATAL') GROUP BY ALL

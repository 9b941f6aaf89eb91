SELECT log_file, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS line_count,
       first(logged_at ORDER BY line_no) AS logged_at, first(log_level ORDER BY line_no) AS log_level,
       string_agg(coalesce(message, line_text), chr(10) ORDER BY line_no) AS full_message
FROM {{entry_lines}} GROUP BY log_file, entry_no

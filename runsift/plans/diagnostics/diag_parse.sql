WITH lines AS (SELECT DISTINCT * FROM diag_lines),
entries AS (
    SELECT log_file, line_no, try_cast(piece.time AS TIMESTAMP) AS utc_time, piece
    FROM (SELECT *, regexp_extract(line_text,
              '(?s)^\[ (.{19}) (TRACE|DEBUG|INFO |WARN |ERROR|FATAL)(.*?)\] '
                  || '\(([^:()]+):(\d{1,9}|\?)\) : (.*)$',
              ['time', 'level', 'context', 'class', 'line', 'message']) AS piece FROM lines)
    WHERE strftime(utc_time, '%Y-%m-%d %H:%M:%S') = piece.time)
SELECT log_file, line_no, utc_time IS NOT NULL AS is_entry, utc_time AT TIME ZONE 'UTC' AS logged_at,
       rtrim(piece.level) AS log_level, nullif(piece.context, '') AS diag_context,
       nullif(piece.class, '?') AS class_name, try_cast(piece.line AS INTEGER) AS source_line,
       piece.message AS message
FROM lines LEFT JOIN entries USING (log_file, line_no)

SELECT DISTINCT diag_id, (logged_at AT TIME ZONE 'UTC')::DATE AS log_date,
       concat('[ ', strftime(logged_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), ' ',
              rpad(log_level, 5, ' '), diag_context, '] (',
              coalesce(regexp_extract(class_name, '([^.]*\.)?[^.]*$'), '?'), ':',
              coalesce(source_line::VARCHAR, '?'), ') : ', message) AS entry_text
FROM diag_events WHERE log_level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')

-- Every distinct line with the number of its entry in the file, 0 before the first.
SELECT *, count(*) FILTER (is_entry) OVER (PARTITION BY log_file ORDER BY line_no) AS entry_no
FROM {{diag_parse}} JOIN (SELECT DISTINCT * FROM diag_lines) USING (log_file, line_no)

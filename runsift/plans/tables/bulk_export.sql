-- Leaves out doc_line, whose spacing and escapes are free.
SELECT log_id::VARCHAR AS doc_id, 'run-logs' AS index_name,
       list_count([run_title, run_file, _datetime::VARCHAR, stored_time::VARCHAR,
                   at_timestamp::VARCHAR, run_sec::VARCHAR, large_category, medium_category,
                   client_ip])::INTEGER AS field_count,
       * EXCLUDE (log_id) REPLACE (
           strftime(_datetime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS _datetime,
           strftime(stored_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS stored_time,
           strftime(at_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS at_timestamp)
FROM run_logs

WITH raw_texts AS (SELECT DISTINCT *, log_doc AS doc FROM log_writes WHERE log_id IS NOT NULL),
last_writes AS (
    FROM {{typed_documents}}
    WHERE write_kind = 'delete' OR write_kind = 'index' AND verdict = 'accepted'
    QUALIFY write_id = max(write_id) OVER (PARTITION BY log_id))
SELECT log_id, run_title, run_file, _datetime, stored_time, at_timestamp, run_sec,
       large_category, medium_category, write_id
FROM (FROM run_logs ANTI JOIN last_writes USING (log_id)
      UNION ALL BY NAME FROM last_writes WHERE write_kind = 'index')

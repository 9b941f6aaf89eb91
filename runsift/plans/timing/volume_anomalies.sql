WITH logs AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, stored_time) AS slot_start, log_id, run_file,
           count(run_file) OVER (PARTITION BY slot_start, run_file) AS runs
    FROM run_logs WHERE stored_time IS NOT NULL),
slots AS (
    SELECT slot_start, count(log_id) AS doc_count,
           first(run_file ORDER BY runs DESC, run_file) AS top_file
    FROM (SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 10 MINUTE))
              AS slot_start FROM logs)
    LEFT JOIN logs USING (slot_start) GROUP BY ALL),
judged AS (
    SELECT *, (median(doc_count) OVER earlier)::BIGINT AS usual_count FROM slots
    WINDOW earlier AS (PARTITION BY (slot_start AT TIME ZONE 'UTC')::TIME ORDER BY slot_start
                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 7)
SELECT slot_start, if(doc_count > usual_count, 'spike', 'drop') AS anomaly, doc_count, usual_count,
       top_file
FROM judged WHERE doc_count > 3 * usual_count + 5 OR usual_count > 3 * doc_count + 5

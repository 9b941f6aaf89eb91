SELECT schema_name,
       (row_number() OVER (
           PARTITION BY schema_name ORDER BY at_timestamp DESC NULLS LAST, log_id))::INTEGER
           AS hit_rank,
       count(*) OVER (PARTITION BY schema_name) AS total_hits, run_logs.*
FROM run_logs, unnest(['declared', 'extended']) schemas(schema_name)
WHERE schema_name = 'declared' OR client_ip IS NULL OR client_ip NOT IN ('192.168.0.1', '127.0.0.1')
QUALIFY hit_rank <= 10

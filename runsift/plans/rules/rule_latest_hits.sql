SELECT rule_id,
       (row_number() OVER (PARTITION BY rule_id ORDER BY _datetime DESC NULLS LAST, log_id))::INTEGER
           AS hit_rank,
       count(*) OVER (PARTITION BY rule_id) AS total_hits, log_id, run_file, _datetime, run_sec
FROM {{percolate}} JOIN run_logs USING (log_id)
QUALIFY hit_rank <= 10

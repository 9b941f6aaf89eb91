SELECT run_file, at_timestamp AS last_shipped, run_title AS last_title, run_sec AS last_run_sec,
       count(*) OVER runs AS run_count, coalesce(sum(run_sec) OVER runs, 0)::BIGINT AS run_sec_sum
FROM {{message_logs}} WHERE run_file IS NOT NULL
WINDOW runs AS (PARTITION BY run_file)
QUALIFY row_number() OVER (runs ORDER BY at_timestamp DESC NULLS LAST, msg_time DESC, topic DESC,
                                         msg_partition DESC, msg_offset DESC) = 1

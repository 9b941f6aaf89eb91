SELECT topic, msg_partition, msg_offset,
       run_title, run_file, _datetime, stored_time, at_timestamp, run_sec,
       large_category, medium_category
FROM {{message_logs}}

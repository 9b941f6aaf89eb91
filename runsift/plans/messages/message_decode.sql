SELECT topic, msg_partition, msg_offset, verdict, bad_fields,
       run_title, run_file, _datetime, stored_time, at_timestamp, run_sec,
       large_category, medium_category
FROM {{decoded_messages}}

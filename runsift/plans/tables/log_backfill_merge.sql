SELECT sent.* EXCLUDE (stored_date)
FROM {{stream_ingest}} sent
JOIN (SELECT DISTINCT topic, msg_partition, msg_offset, msg_time FROM run_messages)
    USING (topic, msg_partition, msg_offset)
ANTI JOIN run_logs known
    ON sent.run_title IS NOT DISTINCT FROM known.run_title
   AND sent.run_file IS NOT DISTINCT FROM known.run_file
   AND sent._datetime IS NOT DISTINCT FROM known._datetime
   AND sent.at_timestamp IS NOT DISTINCT FROM known.at_timestamp
   AND sent.run_sec IS NOT DISTINCT FROM known.run_sec
QUALIFY row_number() OVER (PARTITION BY run_title, run_file, _datetime, at_timestamp, run_sec
                           ORDER BY msg_time, topic, msg_partition, msg_offset) = 1

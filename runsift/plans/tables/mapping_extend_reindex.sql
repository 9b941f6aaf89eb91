SELECT topic, msg_partition, msg_offset,
       if(json_type(object, '/client_ip') IN ('ARRAY', 'OBJECT'), 'rejected', 'moved') AS outcome,
       if(outcome = 'moved', object ->> '/client_ip', NULL) AS client_ip,
       run_file, at_timestamp, run_sec
FROM {{message_logs}}

SELECT topic, msg_partition, msg_offset, msg_key, msg_time,
       concat_ws(': ', verdict, bad_fields) AS reason
FROM {{decoded_messages}} WHERE verdict <> 'accepted'

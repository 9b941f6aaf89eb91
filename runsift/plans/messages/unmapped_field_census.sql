SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS message_count, count(DISTINCT msg_key) AS producer_count,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM {{message_logs}} logs, json_each(logs.object) member
WHERE member.key NOT IN ('run_title', 'run_file', '_datetime', 'stored_time', '@timestamp',
                         'run_sec', 'large_category', 'medium_category')
GROUP BY ALL

WITH messages AS (
    SELECT *, (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date,
           count(*) OVER (PARTITION BY msg_date, msg_key) AS sent_count
    FROM {{decoded_messages}})
SELECT msg_date, msg_key, problem, count(*) AS rejected_count, sent_count,
       count(*) / sent_count AS reject_share, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM messages, unnest(string_split(coalesce(bad_fields, verdict), ',')) problems(problem)
WHERE verdict <> 'accepted'
GROUP BY msg_date, msg_key, problem, sent_count

-- The accepted messages, stamped with their own time and numbered like logs.
SELECT text_no AS log_id, * REPLACE (date_trunc('second', msg_time) AS stored_time)
FROM {{decoded_messages}} WHERE verdict = 'accepted'

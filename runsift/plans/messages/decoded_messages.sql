WITH raw_texts AS (SELECT DISTINCT *, try(decode(msg_value)) AS doc FROM run_messages)
FROM {{typed_documents}}

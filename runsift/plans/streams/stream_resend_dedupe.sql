-- Which copy is stored depends on the order of arrival, so its message id is left out.
SELECT DISTINCT msg_key, doc AS log_doc, run_file, at_timestamp, run_sec
FROM {{message_logs}}

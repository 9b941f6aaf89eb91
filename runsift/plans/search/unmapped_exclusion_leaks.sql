SELECT client_ip, count(*) AS doc_count FROM {{local_logs}} GROUP BY ALL

SELECT DISTINCT * FROM diag_events WHERE log_level IN ('WARN', 'ERROR', 'FATAL')

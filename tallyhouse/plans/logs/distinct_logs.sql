SELECT DISTINCT * FROM request_logs

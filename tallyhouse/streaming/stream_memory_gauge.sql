SELECT container, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, max(ts) AS last_ts,
    first(memory_bytes ORDER BY ts DESC, log_id DESC) AS last_bytes, max(memory_bytes) AS peak_bytes
FROM request_logs WHERE memory_bytes IS NOT NULL GROUP BY ALL

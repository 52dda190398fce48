WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM distinct_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, session_start, max(event_time) AS last_event_time, count(*) AS events,
    count(*) FILTER (event_type = 'Send invoice') AS sends
FROM (SELECT *, max(event_time) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_start
    FROM marked)
GROUP BY ALL

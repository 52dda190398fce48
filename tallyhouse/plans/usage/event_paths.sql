WITH steps AS (
    SELECT user_id, event_type AS from_type,
        CASE WHEN lead(event_time) OVER in_order <= event_time + INTERVAL 30 MINUTE THEN lead(event_type) OVER in_order
            ELSE '(end)' END AS to_type
    FROM distinct_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, insert_id)
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM steps GROUP BY 1, 2

SELECT coalesce(account_id, user_id) AS actor,
    (row_number() OVER (PARTITION BY actor ORDER BY event_time DESC, insert_id))::INT AS recency,
    insert_id, event_time, event_type, app_version, country, device_id
FROM distinct_events
WHERE event_time >= '2026-04-02' AND actor IS NOT NULL
QUALIFY recency <= 50

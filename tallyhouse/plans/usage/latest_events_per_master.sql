SELECT master_user_id,
    (row_number() OVER (PARTITION BY master_user_id ORDER BY e.event_time DESC, insert_id))::INT AS recency,
    insert_id, e.event_time, e.event_type, app_version, country, device_id, account_id_full
FROM distinct_events e JOIN events_resolved USING (insert_id)
WHERE e.event_time >= '2026-04-02' AND master_user_id IS NOT NULL
QUALIFY recency <= 50

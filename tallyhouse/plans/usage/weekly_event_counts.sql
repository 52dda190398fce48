SELECT date_trunc('week', event_time)::DATE AS week_start, event_type, count(*) AS events,
    count(DISTINCT platform_user_id) AS persons
FROM events_resolved GROUP BY ALL

SELECT source_project, event_time::DATE AS event_day, count(*) AS events,
    count(*) FILTER (upload_time::DATE > event_time::DATE) AS late_events, count(DISTINCT user_id) AS users,
    max(event_time) AS last_event_time
FROM distinct_events
WHERE upload_time::DATE BETWEEN '2026-04-03' AND '2026-07-01' AND event_time >= '2026-04-03'
GROUP BY ALL

SELECT source_project, event_time::DATE AS event_day, event_type, count(*) AS events,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM distinct_events GROUP BY ALL

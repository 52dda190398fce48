WITH sends AS (
    SELECT source_project, event_type, (properties ->> 'is_first_time') = 'true' AS flagged,
        row_number() OVER (PARTITION BY source_project, event_type, user_id ORDER BY event_time, insert_id) AS place
    FROM distinct_events WHERE event_type IN ('Send invoice', 'Send estimate') AND user_id IS NOT NULL
)
SELECT source_project, event_type, count(*) FILTER (place = 1) AS users,
    count(*) FILTER (flagged AND place = 1) AS firsts_flagged,
    count(*) FILTER (flagged AND place > 1) AS repeats_flagged
FROM sends GROUP BY ALL

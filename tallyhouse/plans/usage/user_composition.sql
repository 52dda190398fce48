WITH newest AS (
    SELECT source_project, property,
        coalesce(first(seen ORDER BY event_time DESC, insert_id DESC) FILTER (seen IS NOT NULL), '(none)')
            AS property_value
    FROM (SELECT *, unnest(['country', 'app_version', 'plan']) AS property,
            unnest([country, app_version, try_cast(user_properties AS JSON) ->> 'plan']) AS seen
        FROM product_events WHERE user_id IS NOT NULL AND event_time >= '2026-06-01' AND event_time < '2026-07-01')
    GROUP BY source_project, user_id, property
)
SELECT *, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY source_project, property) AS share
FROM newest GROUP BY 1, 2, 3

WITH planned AS (
    SELECT insert_id, event_type, event_time::DATE AS event_day, e.platform_user_id,
        CASE WHEN e.platform_user_id IS NULL THEN 'unresolved'
            ELSE coalesce(arg_max(product_type, tier_priority), 'free') END AS plan
    FROM events_resolved e
    LEFT JOIN subscription_periods p ON p.platform_user_id = e.platform_user_id AND is_active
        AND valid_from <= event_time::DATE AND coalesce(valid_to, DATE 'infinity') > event_time::DATE
    WHERE event_time >= '2026-06-01' AND event_time < '2026-07-01'
    GROUP BY 1, 2, 3, 4
)
SELECT event_day, plan, count(*) AS events, count(*) FILTER (event_type = 'Send invoice') AS sends,
    count(DISTINCT platform_user_id) AS persons
FROM planned GROUP BY ALL

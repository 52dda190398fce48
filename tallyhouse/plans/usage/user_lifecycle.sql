WITH users AS (
    SELECT list(DISTINCT date_trunc('week', event_time)::DATE) AS weeks
    FROM product_events
    WHERE event_type = 'Create invoice' AND user_id IS NOT NULL
        AND event_time >= '2026-03-16' AND event_time < '2026-06-29'
    GROUP BY user_id
)
SELECT week_start,
    count(*) FILTER (list_min(weeks) = week_start) AS new_users,
    count(*) FILTER (week_start IN weeks AND week_start - 7 IN weeks) AS current_users,
    count(*) FILTER (week_start IN weeks AND week_start - 7 NOT IN weeks AND list_min(weeks) < week_start)
        AS resurrected_users,
    count(*) FILTER (week_start NOT IN weeks AND week_start - 7 IN weeks) AS dormant_users
FROM (SELECT DATE '2026-03-16' + 7 * unnest(range(15))::INT AS week_start)
LEFT JOIN users ON list_min(weeks) <= week_start
GROUP BY 1

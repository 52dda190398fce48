WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM product_events
    WHERE event_type = 'Send invoice' AND user_id IS NOT NULL AND event_time >= '2026-03-16'
        AND event_time < '2026-06-29'
)
SELECT cohort_week, week_no::INT AS week_no, count(DISTINCT user_id) AS cohort_size,
    count(*) FILTER (monday - cohort_week = 7 * week_no) AS retained, retained / cohort_size AS retention
FROM (SELECT *, unnest(generate_series(0, (DATE '2026-06-22' - cohort_week) // 7)) AS week_no FROM active) spread
GROUP BY cohort_week, spread.week_no

WITH subscriptions AS (
    SELECT *, date_trunc('month', started_at)::DATE AS first_month, coalesce(expired_at, expires_at)::DATE AS end_date
    FROM subscriptions_by_day WHERE cutoff = '2026-07-01' AND started_at IS NOT NULL
)
SELECT month_start,
    count(*) FILTER (started_at::DATE <= month_start AND coalesce(end_date > month_start, true)) AS active_subs,
    count(*) FILTER (first_month = month_start) AS new_subs,
    avg((trial_started_at IS NOT NULL)::INT) FILTER (first_month = month_start) AS trial_share,
    quantile_disc(sub_length_days, 0.5) FILTER (first_month = month_start) AS median_length_days
FROM (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month_start)
LEFT JOIN subscriptions ON first_month <= month_start
GROUP BY 1

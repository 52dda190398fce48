-- The job's counts are estimates; up to a thousand different prices a product they are these exact ones.
WITH sold AS (
    SELECT app_name, product_id, CASE WHEN intro = 1 THEN 'intro' ELSE 'regular' END AS kind, price,
        unnest(CASE WHEN event_time >= '2026-06-01' AND event_time < '2026-07-01' THEN ['all', 'recent']
            ELSE ['all'] END) AS period
    FROM typed_billing_events
    WHERE event_name IN ('subscription_paid', 'trial_started') AND product_id IS NOT NULL AND price IS NOT NULL
        AND coalesce(intro, 0) IN (0, 1)
), counted AS (
    SELECT period, app_name, product_id, kind, price, count(*) AS uses FROM sold GROUP BY ALL
)
SELECT period, app_name, product_id, kind, (row_number() OVER (product ORDER BY uses DESC, price))::INT AS price_rank,
    price, uses, (sum(uses) OVER product)::BIGINT AS events
FROM counted
WINDOW product AS (PARTITION BY period, app_name, product_id, kind)
QUALIFY price_rank <= 5

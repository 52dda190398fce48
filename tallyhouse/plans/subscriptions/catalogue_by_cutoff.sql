-- The catalogue from the events before each cutoff that other statements need.
WITH sales AS (
    SELECT *
    FROM typed_billing_events
    JOIN (SELECT unnest(generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY)
        || [TIMESTAMP '2025-10-01', TIMESTAMP '2026-03-01', TIMESTAMP 'infinity']) AS cutoff) ON event_time < cutoff
    WHERE event_name IN ('subscription_paid', 'trial_started') AND product_id IS NOT NULL
), products AS (
    SELECT cutoff, app_name, product_id,
        max(duration) AS length_text,
        first(days[1] ORDER BY duration DESC) AS length_days,
        coalesce(first(days[2] ORDER BY trial_duration DESC), 0) AS trial_days,
        max(price) FILTER (coalesce(intro, 0) = 0) AS highest,
        first(price ORDER BY uses DESC, price) FILTER (coalesce(intro, 0) = 0 AND price IS NOT NULL) AS commonest,
        first(price ORDER BY uses DESC, price) FILTER (intro = 1 AND price IS NOT NULL) AS commonest_intro,
        max(try_cast(offer_cents AS BIGINT)) FILTER (regexp_full_match(offer_cents, '[0-9]+')) * 0.01 AS offered,
        bool_or(event_name = 'trial_started') AS had_trial
    FROM (SELECT *, count(*) OVER (PARTITION BY cutoff, app_name, product_id, coalesce(intro, 0), price) AS uses
        FROM sales)
    GROUP BY ALL
)
SELECT cutoff, app_name, product_id,
    coalesce(length_days::VARCHAR, length_text, CASE
        WHEN product_id LIKE '%1weekly%' THEN '7' WHEN product_id LIKE '%1monthly%' THEN '31'
        WHEN product_id LIKE '%quarterly%' THEN '93' WHEN product_id LIKE '%1yearly%' THEN '365' END) AS sub_length,
    trial_days,
    CASE WHEN app_name = 'web' THEN highest ELSE commonest END AS sub_price,
    CASE WHEN app_name = 'web' THEN coalesce(offered, CASE WHEN had_trial THEN 0 END)
        ELSE coalesce(commonest_intro, 0) END::DECIMAL(18, 2) AS trial_price
FROM products
WHERE app_name <> 'web' OR highest IS NOT NULL OR (contains(product_id, '.prod_') AND contains(product_id, '.price_'))

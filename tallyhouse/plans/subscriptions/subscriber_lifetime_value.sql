WITH happenings AS (
    SELECT DISTINCT subscriber_id, [app_name, subscriber_id, original_transaction_id]::VARCHAR AS subscription,
        event_name, event_time, price, duration, days[1] AS bought
    FROM typed_billing_events WHERE event_time < '2026-07-01'
), payments AS (
    FROM happenings WHERE event_name = 'subscription_paid'
), undone AS (
    SELECT DISTINCT subscription, max(p.event_time) AS event_time, true AS is_refunded
    FROM happenings r JOIN payments p USING (subscription)
    WHERE r.event_name = 'subscription_cancelled' AND p.event_time <= r.event_time
    GROUP BY subscription, r.event_time
)
SELECT platform_user_id, count(*) AS payments, coalesce(sum(bought) FILTER (is_refunded IS NULL), 0)::BIGINT AS paid_days,
    coalesce(sum(price) FILTER (is_refunded IS NULL), 0)::DECIMAL(28, 2) AS lifetime_value,
    coalesce(sum(price) FILTER (is_refunded), 0)::DECIMAL(28, 2) AS refunded_value, min(event_time) AS first_paid_at
FROM payments LEFT JOIN undone USING (subscription, event_time) LEFT JOIN subscriber_directory USING (subscriber_id)
GROUP BY 1

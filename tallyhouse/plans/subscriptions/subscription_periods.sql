WITH openings AS (
    SELECT * FROM resolved_subscriptions_by_day
    WHERE platform_user_id IS NOT NULL
    QUALIFY (product_type, status, is_active, is_trial, auto_renew) IS DISTINCT FROM
        lag((product_type, status, is_active, is_trial, auto_renew))
        OVER (PARTITION BY app_name, subscriber_id, original_transaction_id ORDER BY cutoff)
)
SELECT app_name, subscriber_id, original_transaction_id, cutoff::DATE AS valid_from,
    lead(cutoff::DATE) OVER (PARTITION BY app_name, subscriber_id, original_transaction_id ORDER BY cutoff) AS valid_to,
    valid_to IS NULL AS is_current,
    platform_user_id, product_type, tier_priority, status, is_active, is_trial, auto_renew, expires_at
FROM openings

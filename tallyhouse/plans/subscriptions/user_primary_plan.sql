SELECT platform_user_id, app_name, original_transaction_id, product_type, status, expires_at,
    count(*) OVER person AS subscriptions,
    count(*) FILTER (is_active AND auto_renew) OVER person AS renewing,
    renewing > 1 AS has_duplicates
FROM account_subscriptions_rebuild
WHERE platform_user_id IS NOT NULL
WINDOW person AS (PARTITION BY platform_user_id)
QUALIFY row_number() OVER (PARTITION BY platform_user_id ORDER BY is_active DESC,
    CASE WHEN is_active THEN tier_priority END DESC, CASE WHEN is_active THEN expires_at ELSE started_at END DESC,
    app_name, subscriber_id, original_transaction_id) = 1

SELECT app_name, subscriber_id, original_transaction_id, valid_from AS changed_on, platform_user_id,
    lag(product_type) OVER by_day AS from_plan, product_type AS to_plan, status,
    CASE WHEN from_plan IS NULL THEN 'first' WHEN tier_priority > lag(tier_priority) OVER by_day THEN 'upgrade'
        ELSE 'downgrade' END AS direction
FROM subscription_periods
WINDOW by_day AS (PARTITION BY app_name, subscriber_id, original_transaction_id ORDER BY valid_from)
QUALIFY from_plan IS DISTINCT FROM product_type

SELECT platform_user_id, app_name, subscriber_id, original_transaction_id, product_type, status, auto_renew,
    valid_from, valid_to
FROM subscription_periods
WHERE is_active AND valid_from <= '2026-06-15' AND coalesce(valid_to > '2026-06-15', true)

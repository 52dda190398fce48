SELECT product_type, count(*) AS subscriptions, count(DISTINCT platform_user_id) AS persons,
    (SELECT count(*) FROM account_current_plan p WHERE p.is_active AND p.product_type = s.product_type) AS accounts
FROM account_subscriptions_rebuild s WHERE is_active GROUP BY 1

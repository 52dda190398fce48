SELECT app_name, product_type,
    count(*) FILTER (status = 'active') AS subscriptions,
    count(*) FILTER (status = 'trial') AS trials,
    count(DISTINCT platform_user_id) FILTER (status = 'active') AS paying_users,
    count(*) FILTER (status = 'active' AND (sub_price IS NULL OR coalesce(sub_length_days, 0) <= 0)) AS unpriced,
    coalesce(sum(sub_price::DOUBLE * 31 / sub_length_days) FILTER (status = 'active' AND sub_length_days > 0), 0) AS mrr
FROM account_subscriptions_rebuild LEFT JOIN sku_catalogue USING (app_name, product_id)
WHERE is_active
GROUP BY ALL

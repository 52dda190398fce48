SELECT platform_user_id, currency, count(*) AS orders, count(DISTINCT account_id) AS accounts,
    sum(amount)::DECIMAL(28, 2) AS paid
FROM final_orders LEFT JOIN account_identity_dim USING (account_id)
WHERE status = 3
GROUP BY ALL

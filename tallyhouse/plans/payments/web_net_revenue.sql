SELECT account_id, currency,
    count(*) FILTER (txn_type = 'charge') AS charges,
    count(*) FILTER (txn_type = 'refund') AS refunds,
    sum(CASE txn_type WHEN 'charge' THEN amount ELSE -amount END)::DECIMAL(28, 2) AS net_amount,
    min(created) FILTER (txn_type = 'charge') AS first_charge_at
FROM web_charges_ingest
LEFT JOIN (SELECT subscriber_id, min(account_id) AS account_id FROM account_subscriptions_rebuild GROUP BY 1)
    ON subscriber_id = customer_id
WHERE status = 'succeeded' AND txn_type IN ('charge', 'refund')
GROUP BY ALL

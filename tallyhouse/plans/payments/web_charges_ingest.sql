SELECT txn_id, txn_type, customer_id, (amount * 0.01)::DECIMAL(18, 2) AS amount, upper(currency) AS currency, status,
    charge_id, created
FROM web_charges
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY pulled_at DESC) = 1 AND created >= '2025-01-01'

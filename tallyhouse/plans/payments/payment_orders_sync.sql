WITH RECURSIVE runs(run_at, watermark) AS (
    SELECT TIMESTAMPTZ '2026-04-01 01:00:00', NULL::TIMESTAMPTZ
    UNION ALL
    SELECT run_at + INTERVAL 1 MONTH,
        (SELECT max(updated_at) FROM payment_orders WHERE visible_at < run_at AND updated_at >= '2024-04-08')
    FROM runs WHERE run_at < '2026-07-01'
)
SELECT id, account_id,
    coalesce(MAP {1: 'NotStarted', 2: 'IsProcessing', 3: 'Succeeded', 4: 'Failed'}[status], 'Unknown') AS status_name,
    coalesce(MAP {1: 'Invoice', 2: 'PaymentRequest'}[entity_type], 'Unknown') AS entity_name,
    entity_id, amount,
    coalesce(MAP {0: 'USD', 1: 'EUR', 2: 'GBP', 3: 'CAD', 4: 'AUD'}[currency_code], 'Unknown') AS currency,
    fee_amount, client_fee_amount, created_at, updated_at
FROM payment_orders
JOIN runs ON visible_at < run_at AND updated_at >= coalesce(watermark, '2024-04-10') - INTERVAL 2 DAY
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1

SELECT *, coalesce(MAP {0: 'USD', 1: 'EUR', 2: 'GBP', 3: 'CAD', 4: 'AUD'}[currency_code], 'Unknown') AS currency
FROM payment_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1

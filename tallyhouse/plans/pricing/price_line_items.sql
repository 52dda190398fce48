SELECT * EXCLUDE (client_id, currency_code) FROM located_lines
WHERE name_norm IS NOT NULL AND unit_price > 0 AND invoice_date >= '2018-01-01' AND invoice_date < '2026-07-31'
    AND currency_code = 'USD' AND client_address IS NOT NULL

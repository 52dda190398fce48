WITH payments AS (
    SELECT account_id, replace(lower(entity_id), '-', '') AS invoice_key, count(*) AS n, sum(amount) AS collected
    FROM final_orders WHERE status = 3 AND entity_type = 1 AND entity_id IS NOT NULL GROUP BY ALL
), invoices AS (
    SELECT account_id, replace(lower(invoice_id), '-', '') AS invoice_key, invoice_id, total_amount, status
    FROM live_invoices QUALIFY invoice_id = min(invoice_id) OVER (PARTITION BY account_id, invoice_key)
)
SELECT account_id, invoice_key, invoice_id, total_amount, coalesce(n, 0) AS orders,
    coalesce(collected, 0)::DECIMAL(28, 2) AS paid,
    CASE WHEN invoice_id IS NULL THEN 'no_invoice' WHEN n IS NULL THEN 'no_payment' WHEN n > 1 THEN 'paid_twice'
        WHEN collected = total_amount THEN 'matched' ELSE 'amount_differs' END AS outcome
FROM payments FULL JOIN invoices USING (account_id, invoice_key)
WHERE n IS NOT NULL OR status = 'PaidByCard'

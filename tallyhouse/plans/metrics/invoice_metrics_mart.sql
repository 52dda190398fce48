WITH accounts AS (
    SELECT account_id FROM load_invoices UNION SELECT account_id FROM load_estimates
), volume AS (
    SELECT account_id, count(*) AS invoices, avg(total_amount) AS avg_invoice_amount,
        CASE WHEN avg(total_amount) > 0 THEN stddev_pop(total_amount) / avg(total_amount) END AS invoice_amount_cv,
        avg(line_item_count) AS avg_line_items
    FROM load_invoices WHERE invoice_date >= '2026-06-01' AND invoice_date < '2026-07-01' GROUP BY 1
), clients AS (
    SELECT account_id, count(*) AS invoices, (epoch(max(invoice_date)) - epoch(min(invoice_date))) / 86400 AS days
    FROM load_invoices
    WHERE invoice_date >= '2025-07-01' AND invoice_date < '2026-07-01' AND client_id IS NOT NULL
    GROUP BY account_id, client_id
), repeats AS (
    SELECT account_id, avg((invoices >= 2)::INT) AS repeat_customer_ratio,
        avg(days / (invoices - 1)) FILTER (invoices >= 2) AS avg_days_between_repeats
    FROM clients GROUP BY 1
), estimates AS (
    SELECT account_id, count(*) AS estimate_count, avg(converted::INT) AS estimate_to_invoice_rate
    FROM load_estimates WHERE estimate_date >= '2025-07-01' AND estimate_date < '2026-07-01' GROUP BY 1
)
SELECT account_id, coalesce(invoices, 0) AS invoice_count_30d, avg_invoice_amount, invoice_amount_cv,
    avg_line_items, repeat_customer_ratio, avg_days_between_repeats, estimate_count, estimate_to_invoice_rate
FROM accounts
LEFT JOIN volume USING (account_id) LEFT JOIN repeats USING (account_id) LEFT JOIN estimates USING (account_id)
WHERE account_id IS NOT NULL

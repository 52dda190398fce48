SELECT account_id, currency,
    CASE WHEN month_start IS NULL THEN 'total' ELSE 'month' END AS level,
    greatest(month_start, DATE '2025-07-15') AS period_start,
    least((month_start + INTERVAL 1 MONTH)::DATE, DATE '2026-06-20') AS period_end,
    count(*) FILTER (paid) AS paid_count,
    coalesce(sum(total_amount) FILTER (paid), 0)::DECIMAL(28, 2) AS paid_amount,
    count(*) FILTER (overdue) AS overdue_count,
    coalesce(sum(total_amount) FILTER (overdue), 0)::DECIMAL(28, 2) AS overdue_amount,
    count(*) FILTER (NOT paid AND NOT overdue) AS open_count,
    coalesce(sum(total_amount) FILTER (NOT paid AND NOT overdue), 0)::DECIMAL(28, 2) AS open_amount
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM invoices_in_currency)
WHERE (paid OR status = 'NotPaid') AND invoice_date >= '2025-07-15' AND invoice_date < '2026-06-20'
GROUP BY account_id, currency, ROLLUP (month_start)

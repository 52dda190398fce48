WITH busy AS (
    SELECT account_id, date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS n,
        sum(total_amount) AS billed
    FROM live_invoices WHERE invoice_date >= '2025-01-01' AND invoice_date < '2026-07-01' GROUP BY ALL
), months AS (
    SELECT account_id, month_start, coalesce(n, 0) AS invoices, coalesce(billed, 0)::DECIMAL(28, 2) AS amount,
        (amount * 100)::DOUBLE AS cents
    FROM (SELECT account_id,
            unnest(generate_series(min(month_start), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start
        FROM busy GROUP BY 1)
    LEFT JOIN busy USING (account_id, month_start)
)
SELECT account_id, month_start, invoices, amount, invoices / nullif(lag(invoices) OVER in_order, 0) - 1 AS growth,
    CASE WHEN lag(invoices) OVER in_order IS NULL THEN NULL WHEN invoices = 0 THEN 'red'
        WHEN invoices >= 0.9 * lag(invoices) OVER in_order THEN 'green'
        WHEN invoices >= 0.5 * lag(invoices) OVER in_order THEN 'amber' ELSE 'red' END AS health,
    CASE WHEN count(*) OVER past >= 4
        THEN abs(invoices - median(invoices::DOUBLE) OVER past) > 3 * mad(invoices::DOUBLE) OVER past END
            AS count_anomaly,
    CASE WHEN count(*) OVER past >= 4
        THEN abs(cents - median(cents) OVER past) > 3 * mad(cents) OVER past END AS amount_anomaly
FROM months
WINDOW in_order AS (PARTITION BY account_id ORDER BY month_start),
    past AS (PARTITION BY account_id ORDER BY month_start ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)

WITH volume AS (
    SELECT account_id, count(*) FILTER (recent) AS invoices, avg(amount) FILTER (recent) AS mean,
        CASE WHEN mean > 0 THEN stddev_pop(amount) FILTER (recent) / mean END AS cv
    FROM (SELECT account_id, total_amount::DOUBLE AS amount,
        invoice_date >= '2026-06-01' AND invoice_date < '2026-07-01' AS recent FROM live_invoices)
    GROUP BY 1
), repeats AS (
    SELECT account_id, avg((n >= 2)::INT) AS ratio, avg(days / (n - 1)) FILTER (n >= 2) AS gap
    FROM (SELECT account_id, count(*) AS n, (epoch(max(invoice_date)) - epoch(min(invoice_date))) / 86400 AS days
        FROM live_invoices
        WHERE invoice_date >= '2025-07-01' AND invoice_date < '2026-07-01' AND client_id IS NOT NULL
        GROUP BY account_id, client_id)
    GROUP BY 1
), pairs AS (
    SELECT a, b
    FROM (SELECT account_id, [invoice_count_30d, avg_invoice_amount, invoice_amount_cv, repeat_customer_ratio,
            avg_days_between_repeats] AS a
        FROM invoice_metrics_mart WHERE account_id IN (SELECT account_id FROM load_invoices))
    FULL JOIN (SELECT account_id, [invoices, mean, cv, ratio, gap] AS b
        FROM volume LEFT JOIN repeats USING (account_id)) USING (account_id)
)
SELECT metric,
    count(a) FILTER (b IS NULL) AS only_a,
    count(b) FILTER (a IS NULL) AS only_b,
    count(a) FILTER (b IS NOT NULL) AS in_both,
    count(a) FILTER (b IS NOT NULL AND a[i] IS NULL) AS nulls_a,
    count(a) FILTER (b IS NOT NULL AND b[i] IS NULL) AS nulls_b,
    count(a) FILTER (b IS NOT NULL AND ((a[i] IS NULL) <> (b[i] IS NULL)
        OR abs(a[i] - b[i]) > CASE WHEN i = 1 THEN 0 ELSE 1e-6 * greatest(1, abs(a[i]), abs(b[i])) END)) AS mismatches,
    only_a + only_b + mismatches = 0 AS passed
FROM (VALUES (1, 'invoice_count_30d'), (2, 'avg_invoice_amount'), (3, 'invoice_amount_cv'),
    (4, 'repeat_customer_ratio'), (5, 'avg_days_between_repeats')) metrics(i, metric)
LEFT JOIN pairs ON true
GROUP BY metric

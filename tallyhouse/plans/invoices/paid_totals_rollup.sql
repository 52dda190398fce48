WITH income AS (
    SELECT account_id, currency, coalesce(paid_date, marked_paid_date, invoice_date) AS paid_at,
        coalesce(total_amount, 0) AS amount
    FROM invoices_in_currency WHERE paid
    UNION ALL
    SELECT account_id, currency, updated_at, amount FROM final_orders WHERE status = 3 AND entity_type = 2
)
SELECT account_id, currency,
    CASE grouping(year_no, quarter_no, month_no) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
        ELSE 'total' END AS level,
    year_no, quarter_no, month_no, count(*) AS entries, sum(amount)::DECIMAL(28, 2) AS amount
FROM (SELECT *, year(paid_at)::INT AS year_no, quarter(paid_at)::INT AS quarter_no, month(paid_at)::INT AS month_no
    FROM income WHERE paid_at IS NOT NULL)
GROUP BY account_id, currency, ROLLUP (year_no, quarter_no, month_no)

SELECT account_id, avg(waited) AS avg_payment_delay
FROM (SELECT account_id, (epoch_us(coalesce(paid_date, marked_paid_date)) - epoch_us(invoice_date)) / 864e8 AS waited
    FROM live_invoices WHERE paid)
WHERE waited BETWEEN 0 AND 365 GROUP BY 1

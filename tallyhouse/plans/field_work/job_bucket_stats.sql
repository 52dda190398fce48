WITH shown AS (
    SELECT *,
        CASE status WHEN 'paid' THEN invoice.total_amount
            WHEN 'invoiced' THEN coalesce(invoice.total_due, invoice.total_amount) END AS invoiced,
        coalesce(list_sum([coalesce(round(l.unit_price::DECIMAL(19, 2) * l.quantity, 2), 0) - coalesce(l.discount, 0)
            FOR l IN line_items]), 0) AS scope_total,
        unnest(['all', 'allOpen', 'paymentDue', 'scheduled', 'inProgress', 'unscheduled', 'paid']) AS bucket
    FROM service_jobs WHERE is_deleted IS NOT TRUE
)
SELECT account_id, bucket,
    coalesce(CASE WHEN invoiced IS NULL THEN currency_code ELSE invoice.currency_code END, 'USD') AS currency,
    count(*) AS jobs, sum(coalesce(invoiced, scope_total))::DECIMAL(28, 2) AS total_amount
FROM shown
WHERE CASE bucket WHEN 'all' THEN true WHEN 'allOpen' THEN status <> 'paid'
    WHEN 'paymentDue' THEN status IN ('readyForInvoice', 'invoiced') ELSE status = bucket END
GROUP BY ALL

SELECT account_id, currency,
    sum(billed)::DECIMAL(28, 2) AS total_amount,
    sum(collected)::DECIMAL(28, 2) AS total_paid,
    sum(billed - collected)::DECIMAL(28, 2) AS total_due,
    count(*) FILTER (paid) AS paid_count,
    count(*) FILTER (NOT paid) AS unpaid_count,
    count(*) FILTER (overdue) AS overdue_count
FROM (SELECT *, coalesce(total_amount, 0) AS billed, CASE WHEN paid THEN billed ELSE received END AS collected
    FROM invoices_in_currency WHERE paid OR status = 'NotPaid')
GROUP BY ALL

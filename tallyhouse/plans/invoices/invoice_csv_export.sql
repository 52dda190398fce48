SELECT scope, invoice_id, account_id, client_id, invoice_date, status, currency, total_amount,
    received::DECIMAL(28, 2) AS received,
    (CASE WHEN paid THEN 0 ELSE total_amount - received END)::DECIMAL(28, 2) AS total_due
FROM (SELECT *, unnest(['all_clients', 'per_client']) AS scope FROM invoices_in_currency)
WHERE CASE scope WHEN 'all_clients' THEN paid ELSE client_id IS NOT NULL END

SELECT i.*, coalesce(i.currency_code, a.currency_code, 'USD') AS currency
FROM live_invoices i LEFT JOIN load_accounts a USING (account_id)

-- Live invoices with their month, the way in which they were sent, and their account's person.
SELECT date_trunc('month', invoice_date)::DATE AS month_start, account_id, platform_user_id,
    coalesce(sent_method, CASE WHEN mail_status IN ('Sent', 'Opened') THEN 'Email'
        WHEN mail_status = 'MarkedAsSent' THEN 'Manual' END) AS way
FROM live_invoices LEFT JOIN account_identity_dim USING (account_id)
WHERE invoice_date >= '2025-01-01' AND invoice_date < '2026-07-01'

WITH saves AS (
    SELECT a.account_id, sent_method, mail_status, status,
        (epoch_us(modified_time) - epoch_us(a.created_time)) / 36e8 AS waited
    FROM load_accounts a LEFT JOIN invoice_versions v ON v.account_id = a.account_id AND modified_time >= a.created_time
    WHERE NOT is_technical AND a.created_time <= '2026-06-24'
)
SELECT account_id, min(waited) AS hours_to_invoice,
    min(waited) FILTER (sent_method IS NOT NULL OR mail_status IN ('Sent', 'Opened', 'MarkedAsSent')) AS hours_to_send,
    min(waited) FILTER (status IN ('Paid', 'PaidByCard')) AS hours_to_paid,
    CASE WHEN (hours_to_invoice <= 168) IS NOT TRUE THEN 'invoice' WHEN (hours_to_send <= 168) IS NOT TRUE THEN 'send'
        WHEN (hours_to_paid <= 168) IS NOT TRUE THEN 'paid' END AS missing_step,
    (hours_to_send <= 168) IS TRUE AS activated
FROM saves GROUP BY 1

WITH steps AS (
    SELECT *, lag(version_no) OVER saved IS NULL AS is_first,
        lag(status) OVER saved AS old_status, lag(mail_status) OVER saved AS old_mail,
        lag(sent_method) OVER saved AS old_method, lag(received) OVER saved AS old_received,
        status = 'PaidByCard' AND old_status <> 'PaidByCard' AS by_card
    FROM (SELECT DISTINCT *, coalesce(list_sum(received_payments), 0) AS received FROM invoice_versions)
    WINDOW saved AS (PARTITION BY invoice_id ORDER BY version_no)
), happenings AS (
    SELECT *, 'created' AS event, status AS to_value FROM steps WHERE is_first
    UNION ALL BY NAME
    SELECT *, 'status_changed' AS event, old_status AS from_value, status AS to_value
    FROM steps WHERE status <> old_status
    UNION ALL BY NAME
    SELECT *, 'mail_status_changed' AS event, old_mail AS from_value, mail_status AS to_value
    FROM steps WHERE NOT is_first AND mail_status IS DISTINCT FROM old_mail
    UNION ALL BY NAME
    SELECT *, 'sent_method_changed' AS event, old_method AS from_value, sent_method AS to_value
    FROM steps WHERE NOT is_first AND sent_method IS DISTINCT FROM old_method
        AND NOT (old_method IS NULL AND sent_method = 'Email' AND mail_status IS DISTINCT FROM old_mail)
    UNION ALL BY NAME
    SELECT *, 'payment_received' AS event, old_received AS from_amount,
        CASE WHEN by_card THEN total_amount ELSE received END AS to_amount, by_card AS by_psp
    FROM steps WHERE by_card OR abs(received - old_received) > 1
)
SELECT invoice_id, version_no, event, account_id, modified_time, coalesce(actor_type, 'Unknown') AS actor_type,
    from_value, to_value, from_amount::DECIMAL(28, 2) AS from_amount, to_amount::DECIMAL(28, 2) AS to_amount, by_psp
FROM happenings

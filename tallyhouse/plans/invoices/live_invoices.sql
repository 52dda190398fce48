SELECT *, status IN ('Paid', 'PaidByCard') AS paid, coalesce(list_sum(received_payments), 0) AS received,
    status = 'NotPaid' AND coalesce(invoice_date + to_days(due_days) < '2026-07-01', false) AS overdue
FROM final_invoice_versions WHERE is_deleted IS NOT TRUE

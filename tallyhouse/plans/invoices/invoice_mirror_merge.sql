SELECT invoice_id, version_no, account_id, coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS partition_month,
    invoice_date, modified_time, status, total_amount, is_deleted IS TRUE AS is_deleted
FROM final_invoice_versions

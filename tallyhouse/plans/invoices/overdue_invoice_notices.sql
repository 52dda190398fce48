WITH seen AS (
    SELECT * FROM generate_series(TIMESTAMPTZ '2026-06-01', TIMESTAMPTZ '2026-07-01', INTERVAL 1 DAY) AS runs(run)
    JOIN invoice_versions ON modified_time < run
    QUALIFY row_number() OVER (PARTITION BY run, invoice_id ORDER BY version_no DESC) = 1
)
SELECT invoice_id, account_id, run::DATE AS notified_on, version_no, 'overdue_invoice' AS push_id
FROM seen
WHERE status = 'NotPaid' AND is_deleted IS NOT TRUE
    AND epoch_us(invoice_date) + due_days::HUGEINT * 86400000000 < epoch_us(run)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY run) = 1

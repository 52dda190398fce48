WITH delays AS (
    SELECT e.account_id, (epoch_us(invoice_date) - epoch_us(estimate_date)) / 864e8 AS waited
    FROM load_estimates e JOIN load_invoices i ON i.account_id = e.account_id
        AND replace(lower(i.invoice_id), '-', '') = replace(lower(coalesce(e.invoice_id, estimate_id)), '-', '')
), written AS (
    SELECT i.*, timezone(CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone ELSE 'UTC' END,
        i.created_time::TIMESTAMPTZ) AS local_time
    FROM load_invoices i JOIN load_accounts USING (account_id)
)
SELECT account_id, count(*) AS invoices,
    avg((hour(local_time) >= 19)::INT) AS evening_share, avg((isodow(local_time) >= 6)::INT) AS weekend_share,
    count(*) - count(invoice_date) AS undated_drafts,
    count(*) FILTER (notes ILIKE '%call back%' OR notes ILIKE '%follow up%' OR notes ILIKE '%return visit%')
        AS callback_notes,
    count(*) FILTER (notes ILIKE '%the crew%' OR notes ILIKE '%our team%') AS crew_notes,
    (SELECT avg(waited) FROM delays d WHERE d.account_id = written.account_id AND waited BETWEEN 0 AND 365)
        AS avg_estimate_days
FROM written GROUP BY account_id

WITH billed AS (
    SELECT account_id, count(*) AS issued, count(*) FILTER (status IN ('Paid', 'PaidByCard')) AS paid
    FROM live_invoices WHERE invoice_date >= '2026-06-01' AND invoice_date < '2026-07-01' GROUP BY 1
), senders AS (
    SELECT account_id FROM product_events
    WHERE event_type = 'Send invoice' AND event_time >= '2026-06-01' AND event_time < '2026-07-01'
        AND upload_time >= '2026-04-03' AND upload_time < '2026-07-02'
)
SELECT dimension,
    CASE dimension WHEN 'industry' THEN industry WHEN 'team_size' THEN team_size WHEN 'state' THEN state END AS segment,
    count(*) AS accounts, count(m.account_id) AS active_accounts,
    median(invoice_count_30d)::DOUBLE AS median_invoices_30d, count(*) FILTER (status = 'active') AS paying_accounts,
    coalesce(sum(issued), 0)::BIGINT AS invoices, coalesce(sum(paid), 0)::BIGINT AS paid_invoices,
    count(*) FILTER (left(p.account_id, 25) IN (FROM senders)) AS sending_accounts
FROM account_profile_dim p
    LEFT JOIN account_metrics_rebuild m USING (account_id)
    LEFT JOIN account_current_plan USING (account_id)
    LEFT JOIN billed USING (account_id),
    unnest(['industry', 'team_size', 'state', 'all']) AS dimensions(dimension)
GROUP BY 1, 2

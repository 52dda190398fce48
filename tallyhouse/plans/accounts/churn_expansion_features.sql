WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM live_invoices i WHERE i.account_id = p.account_id) AS lifetime_invoices,
        (SELECT count(*) FROM live_invoices i WHERE i.account_id = p.account_id
            AND invoice_date >= '2026-06-01' AND invoice_date < '2026-07-01') AS invoices_30d,
        (SELECT count(*) FROM live_invoices i WHERE i.account_id = p.account_id
            AND invoice_date >= '2026-05-02' AND invoice_date < '2026-06-01') AS invoices_prev_30d,
        (SELECT count(*) FROM service_jobs j WHERE j.account_id = p.account_id AND is_deleted IS NOT TRUE
            AND created_time >= '2026-04-02' AND created_time < '2026-07-01') AS jobs_90d,
        ((epoch_us(TIMESTAMP '2026-07-01') - epoch_us(started_at)) // 86400000000)::INT AS plan_days
    FROM account_current_plan p
)
SELECT account_id, product_type, lifetime_invoices, invoices_30d, invoices_prev_30d, avg_payment_delay, jobs_90d,
    plan_days,
    (is_active AND NOT auto_renew AND expires_at <= '2026-07-15') IS TRUE AS renewal_risk,
    CASE WHEN is_active AND starts_with(product_type, 'fsm_') AND jobs_90d = 0 THEN 'overpaying'
        WHEN is_active AND NOT starts_with(product_type, 'fsm_') AND invoices_30d >= 5 THEN 'outgrowing' END
            AS mismatch,
    (invoices_30d >= 5 AND plan_days >= 2) IS TRUE AS show_flow
FROM counted LEFT JOIN payment_delays USING (account_id)

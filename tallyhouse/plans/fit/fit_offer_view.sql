WITH routed AS (
    SELECT account_id, invoice_count_30d, score, tier, judged_at, CASE
        WHEN m.b2b_clients_present AND avg_invoice_amount >= 2000 AND invoice_count_30d >= 15 THEN 'workers_team'
        WHEN recurring_billing AND on_site_work AND repeat_customer_ratio >= 0.5 THEN 'recurring_automation'
        WHEN contract_based_billing AND on_site_work AND avg_invoice_amount >= 2000 THEN 'contract_deposits'
        WHEN complex_multi_line_jobs AND on_site_work THEN 'jobs_as_folders'
        WHEN scheduling AND on_site_work THEN 'schedule_visits'
        WHEN labour_billing AND estimate_to_invoice_rate < 0.6 THEN 'estimate_workflow' END AS offer
    FROM account_metrics_rebuild m LEFT JOIN scored_evidence USING (account_id)
)
SELECT account_id, invoice_count_30d, score, tier,
    CASE WHEN score IS NULL THEN NULL WHEN offer IS NULL THEN [] ELSE [{offer: offer, weight: 1::DOUBLE}] END
        AS recommended_offers,
    greatest(TIMESTAMPTZ '2026-07-01', judged_at) AS updated_at
FROM routed

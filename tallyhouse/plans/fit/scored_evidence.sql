-- Production verdicts with their resolved flags and points.
WITH resolved AS (
    SELECT v.* REPLACE (
        complex_multi_line_jobs IS TRUE
            AND (contract_based_billing AND avg_line_items <= 2 AND avg_invoice_amount >= 2000) IS NOT TRUE
            AS complex_multi_line_jobs,
        contract_based_billing IS TRUE AND (complex_multi_line_jobs AND avg_line_items >= 3) IS NOT TRUE
            AS contract_based_billing),
        b2b_clients_present, multi_address_work
    FROM latest_verdicts v LEFT JOIN account_metrics_rebuild USING (account_id)
    WHERE judge = 'model_a'
)
SELECT *,
    [(flag IS TRUE)::INT FOR flag IN [on_site_work, labour_billing, scheduling, recurring_billing,
        complex_multi_line_jobs, contract_based_billing, b2b_clients_present, multi_address_work,
        industry IN ('handyman', 'cleaning', 'hvac', 'plumbing', 'painting', 'appliance_repair', 'general_contracting')
    ]] AS signals,
    least(list_dot_product(signals, [40, 25, 15, 10, 15, 10, 10, 5, 15])::INT, 100) AS points,
    (points * 0.01)::DECIMAL(3, 2) AS score,
    CASE WHEN points >= 65 THEN 'strong' WHEN points >= 30 THEN 'weak' ELSE 'none' END AS tier
FROM resolved

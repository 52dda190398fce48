WITH receipts AS (
    SELECT account_id, client_id, total_amount AS amount, count(*) AS repeats,
        (epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) / 864e8 / (count(*) - 1) AS avg_gap_days
    FROM load_invoices
    WHERE client_id IS NOT NULL AND invoice_date IS NOT NULL AND total_amount > 0
    GROUP BY account_id, client_id, total_amount, item_names HAVING count(*) >= 2
), best AS (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY account_id) AS repeat_clients
    FROM receipts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY repeats DESC, amount DESC, client_id, avg_gap_days) = 1
)
SELECT account_id, lower(industry) AS industry, repeat_clients, client_id, repeats, amount, avg_gap_days,
    CASE WHEN avg_gap_days < 11 THEN 'week' WHEN avg_gap_days < 22 THEN '2weeks' ELSE 'month' END AS cadence,
    amount * CASE cadence WHEN 'week' THEN 4 WHEN '2weeks' THEN 2 ELSE 1 END AS monthly_amount,
    is_active IS TRUE AS sub_is_active
FROM best JOIN fit_scoring USING (account_id) LEFT JOIN account_current_plan USING (account_id)
WHERE repeats >= 3 AND repeat_clients >= 2
    AND lower(industry) IN ('cleaning', 'lawn_care_maintenance', 'landscaping', 'pool_spa_service')

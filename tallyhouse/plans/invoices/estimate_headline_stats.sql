WITH recent AS (
    SELECT *, count(currency_code) OVER (PARTITION BY account_id, currency_code) AS uses
    FROM live_estimates WHERE created_time >= '2026-04-02' AND created_time < '2026-07-01'
)
SELECT account_id, count(estimate_id) AS estimates, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_value,
    count(DISTINCT nullif(client_id, '')) AS client_count,
    first(recent.currency_code ORDER BY uses DESC, recent.currency_code) AS currency_code
FROM load_accounts LEFT JOIN recent USING (account_id)
GROUP BY 1

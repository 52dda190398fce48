SELECT date_trunc('month', updated_at)::DATE AS month_start, currency,
    count(*) FILTER (status = 3) AS paid_orders,
    count(*) FILTER (status = 4) AS failed_orders,
    paid_orders / count(*) AS success_rate,
    coalesce(sum(amount) FILTER (status = 3), 0)::DECIMAL(28, 2) AS volume,
    ((2000 * count(*) FILTER (status = 3 AND client_fee_amount > 0) + paid_orders) // nullif(2 * paid_orders, 0)
        * 0.1)::DECIMAL(4, 1) AS fee_on_client_pct
FROM final_orders
WHERE status IN (3, 4) AND updated_at >= '2025-07-01'
GROUP BY 1, 2

WITH periods AS (
    SELECT *, (period_start + length)::DATE AS period_end
    FROM (SELECT *, to_months(MAP {'monthly': 1, 'quarterly': 3, 'annual': 12}[cadence]) AS length,
            unnest(generate_series(date_trunc('year', start_date), DATE '2026-07-01', length))::DATE AS period_start
        FROM active_agreements)
), counted AS (
    SELECT *, coalesce(len([v FOR v IN visits IF v.status = 'Completed' AND v.skipped_at IS NULL
        AND timezone(known_zone, v.visit_time)::DATE BETWEEN period_start AND period_end - 1]), 0) AS completed_visits
    FROM periods
    WHERE period_end > start_date AND coalesce(period_end > billed_through, true) AND period_end <= '2026-07-01'
        AND coalesce(period_start <= end_date, true)
)
SELECT job_id, period_start, period_end, account_id, completed_visits,
    CASE WHEN completed_visits > 0 THEN 'created' ELSE 'skipped' END AS claim_status,
    round(nullif(completed_visits, 0)
        * coalesce(list_sum([l.quantity::DECIMAL(19, 2) * l.unit_price FOR l IN line_items]), 0), 2)::DECIMAL(28, 2)
        AS amount,
    CASE WHEN completed_visits > 0 THEN sha256(to_json(struct_pack(job_id, period_start))::VARCHAR) END AS invoice_id
FROM counted

WITH filtered AS (
    SELECT name_norm, CASE WHEN name_norm IS NULL THEN 1 WHEN (unit_price > 0) IS NOT TRUE THEN 2
        WHEN client_id IS NULL THEN 3 WHEN client_address IS NULL THEN 4
        WHEN (invoice_date >= '2018-01-01' AND invoice_date < '2026-07-31') IS NOT TRUE THEN 5
        WHEN currency_code IS DISTINCT FROM 'USD' THEN 6 WHEN state IS NULL THEN 7 ELSE 8 END AS passed
    FROM located_lines
), reached AS (
    SELECT name_norm, passed + CASE WHEN passed = 8
        THEN least(length((count(*) OVER (PARTITION BY name_norm, passed))::VARCHAR) - 1, 3) ELSE 0 END AS last_step
    FROM filtered
)
SELECT step_no::INT AS step_no,
    ['all', 'named', 'priced', 'has_client', 'has_address', 'sane_date', 'usd', 'has_state', 'name_10', 'name_100',
        'name_1000'][step_no] AS step,
    count(last_step) AS lines, count(DISTINCT name_norm) AS names,
    100 * count(last_step) / nullif((SELECT count(*) FROM reached WHERE last_step >= 3), 0) AS percent
FROM range(1, 12) steps(step_no) LEFT JOIN reached ON last_step >= step_no
GROUP BY steps.step_no

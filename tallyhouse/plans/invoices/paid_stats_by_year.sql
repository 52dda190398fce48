WITH years AS (
    SELECT account_id, currency, year_no, sum(amount) AS earned,
        list(struct_pack(month_no, entries, amount) ORDER BY month_no) AS months
    FROM paid_totals_rollup WHERE level = 'month' GROUP BY 1, 2, 3
)
SELECT account_id, currency, sum(earned)::DECIMAL(28, 2) AS amount,
    list({year_no: year_no, amount: earned, months: months} ORDER BY year_no DESC) AS years
FROM years GROUP BY 1, 2

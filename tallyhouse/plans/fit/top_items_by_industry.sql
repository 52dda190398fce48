WITH sold AS (
    SELECT lower(industry) AS industry, name_norm, count(*) AS lines, count(DISTINCT account_id) AS accounts,
        median(unit_price) AS median_price
    FROM located_lines JOIN fit_scoring USING (account_id)
    WHERE industry IS NOT NULL AND name_norm IS NOT NULL
    GROUP BY 1, 2
)
SELECT industry, (row_number() OVER (PARTITION BY industry ORDER BY lines DESC, name_norm))::INT AS item_rank,
    name_norm, lines, accounts, median_price
FROM sold QUALIFY item_rank <= 10

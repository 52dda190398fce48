SELECT name_norm, row_number() OVER (ORDER BY name_norm) AS name_id, count(*) AS lines,
    count(DISTINCT account_id) AS accounts, quantile_cont(unit_price, 0.25) AS p25, median(unit_price) AS median_price,
    quantile_cont(unit_price, 0.75) AS p75, (p75 - p25) / median_price AS rel_iqr, rel_iqr > 2 AS suppress
FROM price_line_items
GROUP BY name_norm HAVING lines >= 30 AND accounts >= 10

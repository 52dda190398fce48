WITH spreads AS (
    SELECT CASE grouping(state) WHEN 1 THEN 'name' ELSE 'name_state' END AS level, count(*) AS n,
        (quantile_cont(unit_price, 0.75) - quantile_cont(unit_price, 0.25)) / median(unit_price) AS rel_iqr
    FROM price_line_items WHERE state IS NOT NULL
    GROUP BY name_norm, ROLLUP (state) HAVING n >= 30
)
SELECT level, count(*) AS price_groups, sum(n)::BIGINT AS lines, avg((rel_iqr > 2)::INT) AS vague_share,
    median(rel_iqr) AS median_rel_iqr
FROM spreads GROUP BY 1

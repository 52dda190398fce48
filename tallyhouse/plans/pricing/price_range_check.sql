WITH ranges(name_norm, low, high) AS (
    VALUES ('turf cut', 35, 90), ('home tidy visit', 100, 220), ('drain rodding', 120, 300), ('callout visit', 60, 110),
        ('eaves clearing', 250, 400), ('moat dredging', 500, 900)
), overall AS (
    SELECT name_norm, count(*) AS n, median(unit_price) AS median_price,
        median(unit_price) FILTER (state IN ('WA', 'CA', 'NY', 'MA'))
            / median(unit_price) FILTER (state IN ('TX', 'FL', 'GA', 'OK')) AS geo_ratio
    FROM price_line_items GROUP BY 1
), by_state AS (
    SELECT name_norm, state, median(unit_price) AS state_median FROM price_line_items
    WHERE state IS NOT NULL GROUP BY ALL
)
SELECT name_norm, coalesce(n, 0) AS lines, median_price, median_price BETWEEN low AND high AS in_range,
    count(state) AS states, avg((state_median BETWEEN low AND high)::INT) AS states_in_range, geo_ratio,
    geo_ratio > 1 AS order_holds
FROM ranges LEFT JOIN overall USING (name_norm) LEFT JOIN by_state USING (name_norm)
GROUP BY ALL

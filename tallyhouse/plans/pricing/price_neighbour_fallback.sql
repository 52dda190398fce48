WITH grams AS (
    SELECT name_norm, unnest(all_grams) AS gram, len(all_grams) AS size
    FROM (SELECT DISTINCT name_norm, list_distinct(
            [substr(' ' || name_norm || ' ', place, 3) FOR place IN range(1, length(name_norm) + 1)]) AS all_grams
        FROM price_line_items)
), nearest AS (
    SELECT a.name_norm, b.name_norm AS other, median_price, round(count(*) / sqrt(a.size * b.size), 9) AS closeness
    FROM grams a JOIN grams b USING (gram) JOIN price_name_vocabulary v ON v.name_norm = b.name_norm AND NOT suppress
    GROUP BY a.name_norm, b.name_norm, median_price, a.size, b.size
    HAVING closeness >= 0.35
    QUALIFY row_number() OVER (PARTITION BY a.name_norm ORDER BY closeness DESC, b.name_norm) <= 10
), weighed AS (
    SELECT *, 2 * sum(closeness::DECIMAL(10, 9)) OVER (PARTITION BY name_norm ORDER BY median_price)
        >= sum(closeness::DECIMAL(10, 9)) OVER (PARTITION BY name_norm) AS past_half
    FROM nearest
)
SELECT name_norm, count(other)::INT AS neighbours, first(other ORDER BY closeness DESC, other) AS nearest_name,
    max(closeness) AS similarity, min(median_price) FILTER (past_half) AS suggested_price,
    CASE WHEN similarity >= 0.7 THEN 'neighbour' WHEN similarity IS NOT NULL THEN 'model' ELSE 'silent' END AS route
FROM (SELECT name_norm FROM price_line_items EXCEPT SELECT name_norm FROM price_name_vocabulary)
LEFT JOIN weighed USING (name_norm)
GROUP BY 1

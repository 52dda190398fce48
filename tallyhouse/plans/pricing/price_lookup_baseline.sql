WITH train AS (SELECT * FROM price_training_extract WHERE split = 'train'),
answered AS (
    SELECT *, abs(coalesce(in_state, anywhere, (SELECT median(unit_price) FROM train)) - unit_price) AS miss
    FROM price_training_extract
    LEFT JOIN (SELECT name_norm, state, median(unit_price) AS in_state FROM train GROUP BY ALL) USING (name_norm, state)
    LEFT JOIN (SELECT name_norm, median(unit_price) AS anywhere FROM train GROUP BY ALL) USING (name_norm)
    WHERE split <> 'train'
)
SELECT split, slice, count(*) AS lines, count(in_state) AS by_name_state, count(anywhere) - count(in_state) AS by_name,
    count(*) - count(anywhere) AS by_global, avg(miss) AS mae, median(miss / unit_price) AS mdape,
    avg((round(miss / unit_price, 9) <= 0.25)::INT) AS within_25
FROM answered WHERE miss IS NOT NULL
GROUP BY ALL

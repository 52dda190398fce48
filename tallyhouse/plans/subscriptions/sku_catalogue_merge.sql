WITH runs AS (
    SELECT * FROM catalogue_by_cutoff
    WHERE cutoff IN ('2025-10-01', '2026-03-01', '2026-07-01')
    QUALIFY app_name = min(app_name) OVER (PARTITION BY cutoff, product_id)
), stored AS (
    SELECT cutoff, product_id,
        first_value(app_name) OVER so_far AS app_name,
        first_value(sub_length) OVER so_far AS sub_length,
        coalesce(last_value(nullif(trial_days, 0) IGNORE NULLS) OVER so_far, 0) AS trial_days,
        last_value(sub_price IGNORE NULLS) OVER so_far AS sub_price,
        CASE WHEN first_value(app_name) OVER so_far = 'web' THEN first_value(trial_price) OVER so_far
            ELSE last_value(trial_price IGNORE NULLS) OVER so_far END AS trial_price,
        (min(cutoff) OVER so_far)::DATE AS first_seen_date
    FROM runs
    WINDOW so_far AS (PARTITION BY product_id ORDER BY cutoff)
), compared AS (
    SELECT *, (trial_days, sub_price, trial_price) IS DISTINCT FROM
        lag((trial_days, sub_price, trial_price)) OVER (PARTITION BY product_id ORDER BY cutoff) AS changed
    FROM stored
)
SELECT * EXCLUDE (cutoff, changed), (sum(changed::INT) OVER (PARTITION BY product_id) - 1)::INT AS update_count
FROM compared
QUALIFY cutoff = max(cutoff) OVER (PARTITION BY product_id)

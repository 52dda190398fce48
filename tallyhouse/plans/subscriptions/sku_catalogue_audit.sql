WITH sold AS (
    SELECT app_name, product_id, count(*) AS sales, count(*) OVER (PARTITION BY product_id) AS apps
    FROM typed_billing_events
    WHERE event_name IN ('subscription_paid', 'trial_started') AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT app_name, product_id, finding, sales
FROM sold LEFT JOIN sku_catalogue c USING (app_name, product_id),
    unnest(['not_listed', 'no_list_price', 'no_length', 'length_contradicts_id', 'sold_in_several_apps']) AS f(finding)
WHERE CASE finding WHEN 'not_listed' THEN c.product_id IS NULL
    WHEN 'no_list_price' THEN sub_price IS NULL
    WHEN 'no_length' THEN try_cast(sub_length AS INT) IS NULL
    WHEN 'length_contradicts_id' THEN try_cast(sub_length AS INT) <> CASE WHEN product_id LIKE '%1weekly%' THEN 7
        WHEN product_id LIKE '%1monthly%' THEN 31 WHEN product_id LIKE '%quarterly%' THEN 93
        WHEN product_id LIKE '%1yearly%' THEN 365 END
    ELSE apps > 1 END

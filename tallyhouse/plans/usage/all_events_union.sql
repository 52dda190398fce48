WITH logged AS (
    SELECT event_time, event_type AS event_name, user_id AS account_id, 'app' AS source,
        CASE WHEN json_type(properties, '$.value_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN 0.7 * (properties ->> 'value_usd')::DOUBLE END AS revenue
    FROM (SELECT *, try_cast(event_properties AS JSON) AS properties FROM product_events)
    WHERE source_project = 'ios' AND device_id IS NOT NULL
    UNION ALL
    SELECT event_time, event_name, account_id, 'backend', revenue::DOUBLE FROM billing_events WHERE feed = 'ios'
)
SELECT event_time, event_name, account_id, source, max(revenue) AS revenue, count(*) AS copies FROM logged GROUP BY ALL

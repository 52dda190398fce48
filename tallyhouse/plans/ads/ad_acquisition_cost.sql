WITH spent AS (
    SELECT ad_id, sum(spend)::DECIMAL(28, 2) AS spend
    FROM ad_insights_ingest WHERE report_date BETWEEN '2026-06-01' AND '2026-06-30' GROUP BY 1
), attributed AS (
    SELECT try_cast(user_properties AS JSON) ->> '/[Ads | AF] ad_id' AS ad_id, count(DISTINCT user_id) AS reached,
        count(DISTINCT user_id)
            FILTER (user_id IN (SELECT platform_user_id FROM account_subscriptions_rebuild WHERE NOT is_trial))
                AS paying
    FROM product_events
    WHERE source_project = 'web' AND event_time >= '2026-06-01' AND event_time < '2026-07-01'
        AND user_id IS NOT NULL AND ad_id IS NOT NULL
    GROUP BY 1
)
SELECT ad_id, spend IS NOT NULL AS matched, spend, coalesce(reached, 0) AS users, coalesce(paying, 0) AS paying_users,
    spend::DOUBLE / nullif(paying, 0) AS cac
FROM spent FULL JOIN attributed USING (ad_id)

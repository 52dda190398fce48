WITH first_touch AS (
    SELECT user_id, first(campaign ORDER BY event_time, insert_id) AS campaign_id
    FROM (SELECT *, try_cast(user_properties AS JSON) ->> '/initial_[Ads | AF] campaign_id' AS campaign
        FROM product_events WHERE source_project = 'web')
    WHERE campaign IS NOT NULL GROUP BY 1
), trials AS (
    SELECT campaign_id, timezone('America/Los_Angeles', event_time)::DATE AS report_date, count(DISTINCT user_id) AS n
    FROM product_events JOIN first_touch USING (user_id)
    WHERE source_project = 'web' AND event_type = 'Trial started' GROUP BY ALL
), spent AS (
    SELECT campaign_id, report_date, sum(spend)::DECIMAL(28, 2) AS spend FROM ad_insights_ingest GROUP BY ALL
)
SELECT campaign_id, report_date, spend, coalesce(n, 0) AS trial_users, spend::DOUBLE / n AS cost_per_trial
FROM spent FULL JOIN trials USING (campaign_id, report_date)

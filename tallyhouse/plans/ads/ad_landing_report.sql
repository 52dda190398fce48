WITH sums AS (
    SELECT source_account, CASE grouping(page, ad_id) WHEN 0 THEN 'ad' WHEN 1 THEN 'landing' ELSE 'total' END AS level,
        page AS landing, ad_id, sum(spend)::DECIMAL(28, 2) AS spend, sum(impressions)::BIGINT AS impressions,
        sum(click_count)::BIGINT AS click_count, sum(purchases)::BIGINT AS purchases
    FROM (SELECT *, coalesce(landing, '(unknown)') AS page FROM ad_insights_ingest
        LEFT JOIN ad_link_audit USING (ad_id))
    WHERE report_date BETWEEN '2026-06-01' AND '2026-06-30'
    GROUP BY source_account, ROLLUP (page, ad_id)
)
SELECT *, 1000 * spend::DOUBLE / nullif(impressions, 0) AS cpm, spend::DOUBLE / nullif(click_count, 0) AS cpc,
    100 * click_count / nullif(impressions, 0) AS ctr, spend::DOUBLE / nullif(purchases, 0) AS cpa
FROM sums

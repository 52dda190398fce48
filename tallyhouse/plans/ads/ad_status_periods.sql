SELECT ad_id, snapshot_at AS valid_from, lead(snapshot_at) OVER (PARTITION BY ad_id ORDER BY snapshot_at) AS valid_to,
    ad_status, adset_status, campaign_status, creative_id
FROM (SELECT DISTINCT * FROM ad_snapshots)
JOIN (SELECT ad_id, snapshot_at FROM ad_status_changes
    UNION SELECT ad_id, min(snapshot_at) FROM ad_snapshots GROUP BY 1) USING (ad_id, snapshot_at)

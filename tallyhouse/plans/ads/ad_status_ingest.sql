SELECT ad_id, source_account, campaign_id, adset_id, ad_name, creative_id,
    CASE WHEN ad_status <> 'ACTIVE' THEN ad_status WHEN adset_status <> 'ACTIVE' THEN 'ADSET_' || adset_status
        WHEN campaign_status <> 'ACTIVE' THEN 'CAMPAIGN_' || campaign_status ELSE 'ACTIVE' END AS effective_status,
    min(snapshot_at) OVER ad AS first_seen_at,
    snapshot_at AS last_seen_at,
    count(*) FILTER (snapshot_at >= '2026-04-02') OVER ad AS observations_kept
FROM (SELECT DISTINCT * FROM ad_snapshots)
WINDOW ad AS (PARTITION BY ad_id)
QUALIFY snapshot_at = max(snapshot_at) OVER ad

SELECT ad_id, snapshot_at, field, lag(snapshot_at) OVER seen AS previous_seen_at, lag(new_value) OVER seen AS old_value,
    new_value
FROM (SELECT DISTINCT ad_id, snapshot_at,
        unnest(['ad_status', 'adset_status', 'campaign_status', 'creative_id']) AS field,
        unnest([ad_status, adset_status, campaign_status, creative_id]) AS new_value
    FROM ad_snapshots)
WINDOW seen AS (PARTITION BY ad_id, field ORDER BY snapshot_at)
QUALIFY previous_seen_at IS NOT NULL AND old_value IS DISTINCT FROM new_value

WITH creatives AS (
    SELECT ad_id, coalesce(try_cast(object_story_spec AS JSON), '{}') AS story,
        coalesce(try_cast(asset_feed_spec AS JSON), '{}') AS feed
    FROM ad_snapshots QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY snapshot_at DESC) = 1
), links AS (
    SELECT *,
        coalesce(story ->> '$.link_data.link', story ->> '$.link_data.child_attachments[0].link',
            story ->> '$.video_data.call_to_action.value.link', feed ->> '$.link_urls[0].website_url',
            feed ->> '$.call_to_actions[0].value.link') AS landing_full,
        list_sort(list_distinct(flatten([
            [story ->> '$.link_data.link', story ->> '$.video_data.call_to_action.value.link'],
            story ->> '$.link_data.child_attachments[*].link', feed ->> '$.link_urls[*].website_url',
            feed ->> '$.call_to_actions[*].value.link']))) AS all_links
    FROM creatives
)
SELECT ad_id, landing_full, split_part(split_part(landing_full, '#', 1), '?', 1) AS landing,
    [pair[12:] FOR pair IN string_split(regexp_extract(split_part(landing_full, '#', 1), '\?(.*)', 1), '&')
        IF starts_with(pair, 'utm_source=')][1] AS utm_source,
    all_links,
    list_unique([split_part(split_part(link, '#', 1), '?', 1) FOR link IN all_links]) > 1 AS link_mismatch,
    CASE WHEN json_array_length(story, '$.link_data.child_attachments') > 0
            OR json_array_length(feed, '$.link_urls') > 1 THEN 'carousel'
        WHEN (story ->> 'video_data') IS NOT NULL THEN 'video'
        WHEN len(all_links) > 0 THEN 'static' ELSE 'unknown' END AS creative_format
FROM links

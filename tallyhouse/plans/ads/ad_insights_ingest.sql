SELECT report_date, ad_id, source_account, campaign_id, adset_id, impressions, coalesce(click_count, 0) AS click_count,
    spend,
    coalesce(list_sum([try_cast(entry ->> 'value' AS BIGINT)
        FOR entry IN json_extract(try_cast(actions AS JSON), '$[*]')
        IF (entry ->> 'action_type') = 'omni_purchase' AND regexp_full_match(entry ->> 'value', '[0-9]+')]), 0)::BIGINT
        AS purchases
FROM ad_insights
QUALIFY row_number() OVER (PARTITION BY report_date, ad_id ORDER BY pulled_at DESC) = 1

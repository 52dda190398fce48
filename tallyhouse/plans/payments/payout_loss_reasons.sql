WITH losses AS (
    SELECT 'missing_field' AS kind, list_distinct(currently_due) AS reasons, count(*) OVER () AS base
    FROM payout_stages WHERE starts_with(stage, 'left_at_')
    UNION ALL
    SELECT 'never_enabled', [CASE
        WHEN starts_with(disabled_reason, 'rejected.') THEN 'rejected'
        WHEN disabled_reason = 'under_review' THEN 'under_review'
        WHEN list_contains(past_due, 'business_profile.url') IS NOT TRUE THEN 'other_requirement'
        WHEN list_unique(past_due) > 1 THEN 'website_and_more'
        WHEN list_contains(error_codes, 'invalid_url_website_inaccessible') THEN 'website_refused'
        ELSE 'website_missing' END], count(*) OVER ()
    FROM payout_stages WHERE stage = 'never_enabled'
)
SELECT kind, reason, count(*) AS attempts, 100 * count(*) / base AS percent
FROM (SELECT kind, base, unnest(reasons) AS reason FROM losses)
GROUP BY kind, reason, base

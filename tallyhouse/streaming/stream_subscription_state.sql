WITH expiring AS (
    SELECT * REPLACE (CASE WHEN is_trial THEN coalesce(refunded_at, expired_at, trial_started_at + INTERVAL 7 DAY)
        ELSE expires_at END AS expires_at)
    FROM subscriptions_by_day WHERE cutoff = '2026-07-01'
), judged AS (
    SELECT app_name, subscriber_id, original_transaction_id, product_id, paid_count, auto_renew, expires_at,
        CASE WHEN refunded_at IS NOT NULL THEN 'refunded'
            WHEN expired_at IS NOT NULL OR expires_at IS NULL OR expires_at < cutoff THEN 'expired'
            WHEN is_trial THEN 'trial' ELSE 'active' END AS status
    FROM expiring
)
SELECT *, status IN ('trial', 'active') AS is_active FROM judged

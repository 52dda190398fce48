SELECT app_name, subscriber_id, original_transaction_id, account_id, resolved_via, platform_user_id, user_resolved_via,
    master_user_id, product_id, product_type, tier_priority, store_country, firebase_id, sub_length_days, paid_count,
    started_at, expires_at, is_trial, auto_renew, status, is_active
FROM resolved_subscriptions_by_day WHERE cutoff = '2026-07-01'

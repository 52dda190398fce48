SELECT app_name, subscriber_id, original_transaction_id, product_id, sub_length_days, started_at, trial_started_at,
    paid_count, is_trial, auto_renew, expires_at, status, is_active
FROM subscriptions_by_day WHERE cutoff = '2026-07-01'

SELECT platform_user_id,
    count(*) FILTER (event_type = 'Subscription paid') AS paid_events,
    count(*) FILTER (event_type NOT IN ('Subscription paid', 'Subscription expired', 'Subscription restored',
        'Subscription cancelled', 'Trial started', 'Renew state changed', 'Renew product changed', 'Billing retry',
        'Account created', 'Account platform linked', 'Push sent', 'Payment received', 'Payout received',
        'Payment account status', 'fit.cohort_assigned', 'fit_trial_started')) AS activity_events,
    CASE WHEN count(insert_id) = 0 THEN 'unseen' WHEN activity_events > 0 THEN 'active'
        WHEN paid_events > 0 THEN 'dormant' ELSE 'server_only' END AS verdict
FROM (SELECT DISTINCT platform_user_id FROM account_subscriptions_rebuild WHERE is_active)
LEFT JOIN (SELECT * FROM events_resolved WHERE event_time >= '2026-06-01' AND event_time < '2026-07-01')
    USING (platform_user_id)
WHERE platform_user_id IS NOT NULL
GROUP BY 1

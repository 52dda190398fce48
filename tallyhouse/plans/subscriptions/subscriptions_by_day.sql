-- Every subscription as a full rebuild sees it at each midnight of the last month.
WITH folded AS (
    SELECT cutoff, app_name, subscriber_id, original_transaction_id,
        coalesce(
            first(product_id ORDER BY event_time DESC, product_id DESC)
                FILTER (event_name = 'subscription_paid' AND product_id IS NOT NULL),
            first(product_id ORDER BY event_time DESC, product_id DESC)
                FILTER (event_name = 'trial_started' AND product_id IS NOT NULL)) AS product_id,
        max(days[1]) AS sub_length_days,
        min(event_time) FILTER (event_name IN ('subscription_paid', 'trial_started')) AS started_at,
        min(event_time) FILTER (event_name = 'trial_started') AS trial_started_at,
        count(*) FILTER (event_name = 'subscription_paid') AS paid_count,
        first(renew_enabled ORDER BY event_time DESC, renew_enabled DESC)
            FILTER (event_name = 'renew_state_changed' AND renew_enabled IS NOT NULL) = 1 AS auto_renew,
        max(event_time) FILTER (event_name = 'subscription_paid') AS last_paid_at,
        max(event_time) FILTER (event_name = 'subscription_expired') AS expired_at,
        max(event_time) FILTER (event_name = 'subscription_cancelled') AS refunded_at,
        first(store_country ORDER BY event_time DESC, store_country DESC)
            FILTER (store_country IS NOT NULL) AS store_country,
        first(upper(firebase_id) ORDER BY event_time DESC, upper(firebase_id) DESC)
            FILTER (firebase_id IS NOT NULL) AS firebase_id
    FROM typed_billing_events
    JOIN generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) runs(cutoff)
        ON event_time < cutoff
    WHERE subscriber_id IS NOT NULL AND original_transaction_id IS NOT NULL
        AND event_name IN ('subscription_paid', 'trial_started', 'subscription_expired', 'subscription_cancelled',
            'renew_state_changed', 'renew_product_changed')
    GROUP BY 1, 2, 3, 4
)
SELECT folded.*,
    trial_started_at IS NOT NULL AND paid_count = 0 AS is_trial,
    coalesce(refunded_at, expired_at, CASE WHEN paid_count > 0 THEN last_paid_at + to_days(sub_length_days)
        ELSE trial_started_at + to_days(coalesce(nullif(trial_days, 0), 7)) END) AS expires_at,
    CASE WHEN refunded_at IS NOT NULL THEN 'refunded'
        WHEN expired_at IS NOT NULL OR expires_at IS NULL OR expires_at < cutoff THEN 'expired'
        WHEN is_trial THEN 'trial' ELSE 'active' END AS status,
    status IN ('trial', 'active') AS is_active
FROM folded LEFT JOIN catalogue_by_cutoff USING (cutoff, app_name, product_id)

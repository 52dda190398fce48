-- Billing events with their app, the first entry of each parameter, and durations in days.
WITH unpacked AS (
    SELECT CASE WHEN starts_with(feed, 'web_') THEN 'web' ELSE feed END AS app_name,
        account_id AS subscriber_id, event_time::TIMESTAMP AS event_time, event_name, firebase_id,
        [p.value.string_value FOR p IN event_params IF p.key = 'product_id'][1] AS product_id,
        [p.value.string_value FOR p IN event_params IF p.key = 'original_transaction_id'][1]
            AS original_transaction_id,
        [p.value.string_value FOR p IN event_params IF p.key = 'subscription_duration'][1] AS duration,
        [p.value.string_value FOR p IN event_params IF p.key = 'trial_duration'][1] AS trial_duration,
        [p.value.string_value FOR p IN event_params IF p.key = 'store_country'][1] AS store_country,
        [p.value.string_value FOR p IN event_params IF p.key = 'offer_metadata.trial_price'][1] AS offer_cents,
        [p.value.int_value FOR p IN event_params IF p.key = 'is_in_intro_offer_period'][1] AS intro,
        [p.value.int_value FOR p IN event_params IF p.key = 'renew_enabled'][1] AS renew_enabled,
        [p.value.numeric_value FOR p IN event_params IF p.key = 'user_price'][1] AS price
    FROM billing_events
)
SELECT *,
    [coalesce(try_cast(regexp_extract(text, '[0-9]+') AS INT), 1)
        * CASE regexp_extract(lower(text), '[dwmy]') WHEN 'd' THEN 1 WHEN 'w' THEN 7 WHEN 'm' THEN 31 WHEN 'y'
            THEN 365 END
        FOR text IN [duration, trial_duration]] AS days
FROM unpacked

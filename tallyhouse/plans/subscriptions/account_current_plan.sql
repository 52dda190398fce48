WITH candidates AS (
    SELECT o.account_id, o.master_user_id, s.* EXCLUDE (account_id, master_user_id)
    FROM master_owned_accounts o
    JOIN master_platform_links l ON l.master_user_id = o.master_user_id AND l.is_first_link
    JOIN account_subscriptions_rebuild s ON s.platform_user_id = l.platform_user_id
    WHERE role = 'owned'
    UNION ALL
    SELECT i.account_id, NULL, s.* EXCLUDE (account_id, master_user_id)
    FROM (SELECT account_id, unnest([user_id, left(user_id, 25)]) AS spelling FROM load_account_identifiers) i
    JOIN account_subscriptions_rebuild s ON s.subscriber_id = spelling
    WHERE i.account_id NOT IN (SELECT account_id FROM master_owned_accounts)
)
SELECT account_id, master_user_id, app_name, product_id, product_type, status, is_active, is_trial, started_at,
    expires_at, auto_renew
FROM candidates
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY is_active DESC, expires_at DESC NULLS FIRST,
    app_name, subscriber_id, original_transaction_id, master_user_id) = 1

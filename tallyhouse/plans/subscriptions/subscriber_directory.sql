WITH identified AS (
    SELECT subscriber_id, min(account_id) AS own_account, arg_min(user_id, account_id) AS own_user
    FROM (SELECT account_id, user_id, unnest([user_id, left(user_id, 25)]) AS subscriber_id
        FROM load_account_identifiers)
    GROUP BY 1
), owned AS (
    SELECT public_id AS subscriber_id, min(account_id) AS owned_account FROM first_link_accounts GROUP BY 1
), linked AS (
    SELECT subscriber_id, master_user_id, platform_user_id AS canonical_user
    FROM (SELECT public_id AS subscriber_id, min(master_user_id) AS master_user_id
        FROM master_platform_links GROUP BY 1)
    JOIN canonical_links USING (master_user_id)
)
SELECT subscriber_id, master_user_id,
    coalesce(own_account, owned_account) AS account_id,
    CASE WHEN own_account IS NOT NULL THEN 'identifiers' WHEN owned_account IS NOT NULL THEN 'first_link' END
        AS resolved_via,
    coalesce(canonical_user, own_user) AS platform_user_id,
    CASE WHEN canonical_user IS NOT NULL THEN 'master' WHEN own_user IS NOT NULL THEN 'identifiers' END
        AS user_resolved_via
FROM identified FULL JOIN owned USING (subscriber_id) FULL JOIN linked USING (subscriber_id)

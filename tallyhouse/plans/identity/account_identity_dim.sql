WITH known AS (SELECT account_id FROM load_account_identifiers UNION SELECT account_id FROM load_accounts)
SELECT account_id,
    left(account_id, 25) AS account_short,
    user_id AS platform_user_id,
    account_id IN (SELECT account_id FROM load_accounts) AS in_accounts_snapshot,
    (SELECT min(master_user_id) FROM master_owned_accounts o
        WHERE o.account_id = known.account_id AND role = 'owned') AS master_via_owner,
    (SELECT min(master_user_id) FROM master_platform_links l
        WHERE l.platform_user_id = user_id) AS master_via_platform_link,
    count(*) OVER (PARTITION BY left(account_id, 25)) = 1 AS short_is_unique
FROM known LEFT JOIN load_account_identifiers USING (account_id)

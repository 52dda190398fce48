SELECT DISTINCT master_user_id, account_id, platform_user_id, public_id, platform, product, user_deleted
FROM master_owned_accounts LEFT JOIN canonical_links USING (master_user_id)
WHERE role = 'owned'

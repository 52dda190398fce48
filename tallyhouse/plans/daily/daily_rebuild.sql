SELECT 'account_metrics_rebuild' AS job, count(*) AS row_count FROM account_metrics_rebuild
UNION ALL SELECT 'load_account_identifiers', count(*) FROM load_account_identifiers
UNION ALL SELECT 'load_master_users', count(*) FROM load_master_users
UNION ALL SELECT 'invoice_line_items', count(*) FROM invoice_line_items
UNION ALL SELECT 'master_platform_links', count(*) FROM master_platform_links
UNION ALL SELECT 'master_owned_accounts', count(*) FROM master_owned_accounts
UNION ALL SELECT 'account_identity_dim', count(*) FROM account_identity_dim
UNION ALL SELECT 'platform_user_dim', count(*) FROM platform_user_dim
UNION ALL SELECT 'account_subscriptions_rebuild', count(*) FROM account_subscriptions_rebuild
UNION ALL SELECT 'account_current_plan', count(*) FROM account_current_plan
UNION ALL SELECT 'fit_scoring', count(*) FROM fit_scoring

SELECT coalesce(country, 'unknown') AS country, count(*) AS attempts, count(DISTINCT account_id) AS accounts_trying,
    count(DISTINCT account_id) FILTER (charges_enabled) AS accounts_connected
FROM payout_accounts WHERE account_id IS NOT NULL GROUP BY 1

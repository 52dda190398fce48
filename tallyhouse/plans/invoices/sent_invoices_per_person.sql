SELECT platform_user_id, month_start, count(*) AS sent, count(DISTINCT account_id) AS accounts
FROM sent_invoices WHERE way IS NOT NULL AND platform_user_id IS NOT NULL GROUP BY ALL

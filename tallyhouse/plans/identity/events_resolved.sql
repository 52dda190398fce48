WITH accounts AS (
    SELECT * FROM account_identity_dim QUALIFY account_id = min(account_id) OVER (PARTITION BY account_short)
), persons AS (
    SELECT user_short, min(platform_user_id) AS platform_user_id FROM platform_user_dim GROUP BY 1
), matched AS (
    SELECT insert_id, event_time, event_type, a.account_id AS account_id_full,
        coalesce(p.platform_user_id, a.platform_user_id) AS platform_user_id
    FROM distinct_events e
    LEFT JOIN accounts a ON a.account_short = coalesce(e.account_id, e.user_id)
    LEFT JOIN persons p ON p.user_short = left(e.user_id, 25)
)
SELECT matched.*, master_user_id FROM matched LEFT JOIN platform_user_dim USING (platform_user_id)

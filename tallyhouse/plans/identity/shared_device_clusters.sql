WITH RECURSIVE devices AS (
    SELECT account_id, min(account_id) OVER (PARTITION BY kind, device) AS hub
    FROM (SELECT account_id, unnest([1, 2, 3]) AS kind, unnest([firebase_id, idfa, vendor_id]) AS device
        FROM load_account_identifiers)
    WHERE device NOT IN ('', '00000000-0000-0000-0000-000000000000')
), ties AS (
    SELECT account_id AS a, hub AS b FROM devices WHERE account_id <> hub
    UNION SELECT hub, account_id FROM devices WHERE account_id <> hub
), reached(origin, account_id) AS (
    SELECT a, a FROM ties GROUP BY a HAVING a < min(b)
    UNION SELECT origin, b FROM reached JOIN ties ON a = account_id
)
SELECT account_id, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS accounts,
    count(DISTINCT user_id) OVER (PARTITION BY cluster_id) AS users
FROM (SELECT account_id, min(origin) AS cluster_id FROM reached GROUP BY 1)
JOIN load_account_identifiers USING (account_id)

WITH own AS (
    SELECT user_id AS platform_user_id, list(account_id ORDER BY account_id) AS own_ids
    FROM load_account_identifiers WHERE user_id IS NOT NULL GROUP BY 1
), linked AS (
    SELECT platform_user_id, min(master_user_id) AS master_user_id, count(DISTINCT master_user_id) AS masters,
        list_sort(list_distinct(list(account_id) FILTER (role = 'owned'))) AS owned_ids
    FROM master_platform_links LEFT JOIN master_owned_accounts USING (master_user_id)
    GROUP BY 1
)
SELECT platform_user_id, left(platform_user_id, 25) AS user_short, master_user_id,
    coalesce(masters, 0) AS master_count,
    coalesce(own_ids, owned_ids, []) AS account_ids,
    len(account_ids) AS account_count,
    CASE WHEN account_count = 1 THEN account_ids[1] END AS sole_account_id
FROM own FULL JOIN linked USING (platform_user_id)

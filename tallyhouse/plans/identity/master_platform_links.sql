SELECT * REPLACE (coalesce(is_first_link, false) AS is_first_link)
FROM (SELECT master_user_id, unnest(links, recursive := true) FROM load_master_users)
WHERE platform_user_id IS NOT NULL

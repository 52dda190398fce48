WITH exports AS (
    SELECT try_cast(left(snapshot_id, 10) AS DATE) AS day, max(snapshot_id) AS snapshot_id
    FROM snapshot_lines
    WHERE collection_name = 'masterUser' AND day IS NOT NULL
        AND snapshot_id IN (SELECT snapshot_id FROM snapshot_lines WHERE collection_name = '.complete')
    GROUP BY day
), seen AS (
    SELECT day, struct_pack(master_user_id, platform_user_id, platform, product) AS link,
        bool_or(coalesce(is_first_link, false)) AS flag, min(created_at) AS link_created_at
    FROM (SELECT snapshot_id, master_user_id, unnest(links, recursive := true) FROM masters_of_each_export)
    JOIN exports USING (snapshot_id)
    WHERE platform_user_id IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM (SELECT DISTINCT link, unnest((SELECT list(day) FROM exports)) AS day FROM seen)
    LEFT JOIN seen USING (link, day)
    QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY link ORDER BY day)
)
SELECT link.*, day AS valid_from, lead(day) OVER by_day AS valid_to, flag AS is_first_link, link_created_at,
    valid_to IS NULL AS is_current,
    valid_to IS NOT NULL AND lead(flag) OVER by_day IS NULL AS is_deleted
FROM changes
WINDOW by_day AS (PARTITION BY link ORDER BY day)
QUALIFY flag IS NOT NULL

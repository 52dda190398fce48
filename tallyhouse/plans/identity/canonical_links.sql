SELECT * FROM master_platform_links
QUALIFY row_number() OVER (
    PARTITION BY master_user_id ORDER BY is_first_link DESC, created_at, platform_user_id, platform, product
) = 1

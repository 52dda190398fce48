WITH read AS (
    SELECT coalesce(state_tier, CASE WHEN regexp_matches(client_address, '(?i)(^|[^a-z0-9])('
        || 'Alabama|Alaska|Arizona|Arkansas|California|Colorado|Connecticut|Delaware|District of Columbia|Florida|'
        || 'Georgia|Hawaii|Idaho|Illinois|Indiana|Iowa|Kansas|Kentucky|Louisiana|Maine|Maryland|Massachusetts|'
        || 'Michigan|Minnesota|Mississippi|Missouri|Montana|Nebraska|Nevada|New Hampshire|New Jersey|New Mexico|'
        || 'New York|North Carolina|North Dakota|Ohio|Oklahoma|Oregon|Pennsylvania|Rhode Island|South Carolina|'
        || 'South Dakota|Tennessee|Texas|Utah|Vermont|Virginia|Washington|West Virginia|Wisconsin|Wyoming'
        || ')($|[^a-z0-9])') THEN 3 WHEN zip IS NOT NULL THEN 4 END) AS first_tier
    FROM price_line_items
)
SELECT tier, reading, count(first_tier) AS lines, count(first_tier) / (SELECT nullif(count(*), 0) FROM read) AS share
FROM (VALUES (1, 'code_before_zip'), (2, 'any_state_code'), (3, 'state_name'), (4, 'zip_alone')) tiers(tier, reading)
LEFT JOIN read ON first_tier <= tier
GROUP BY tier, reading

WITH contacts AS (
    SELECT account_id,
        bool_or(coalesce(regexp_matches(name, '(?i)LLC|Inc|Corp|Property Management|LLP|Ltd'), false)) AS b2b,
        count(DISTINCT nullif(lower(regexp_replace(address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ''))
            AS addresses
    FROM (SELECT account_id, unnest(info, recursive := true) FROM load_clients) GROUP BY 1
), names AS (
    SELECT account_id, list({name: name, count: uses} ORDER BY uses DESC, name)[:50] AS top_item_names
    FROM (SELECT account_id, name, count(*) AS uses
        FROM (SELECT account_id, unnest(item_names) AS name FROM load_invoices) GROUP BY ALL)
    GROUP BY 1
)
SELECT account_id, business_name, created_time, mart.* EXCLUDE (account_id),
    b2b AS b2b_clients_present, addresses AS distinct_addresses, addresses >= 2 AS multi_address_work,
    top_item_names, TIMESTAMP '2026-07-02' AS expires_at
FROM load_accounts
JOIN invoice_metrics_mart mart USING (account_id)
LEFT JOIN contacts USING (account_id) LEFT JOIN names USING (account_id)
WHERE NOT is_technical AND account_id IN (SELECT account_id FROM load_invoices WHERE created_time >= '2026-04-02')

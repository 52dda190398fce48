WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY modified_time, invoice_id) - 1 AS earlier
    FROM invoice_mirror_merge WHERE modified_time >= '2025-07-01'
)
SELECT account_id, earlier // 100 + 1 AS page_no, (earlier % 100 + 1)::INT AS position,
    account_id || '|' || invoice_id AS item_id, modified_time,
    CASE WHEN is_deleted THEN 'deleted' ELSE 'updated' END AS change,
    CASE WHEN NOT is_deleted THEN status END AS status,
    CASE WHEN NOT is_deleted THEN total_amount END AS total_amount,
    earlier // 100 < max(earlier // 100) OVER (PARTITION BY account_id) AS has_more
FROM numbered

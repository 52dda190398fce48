WITH entries AS (
    SELECT doc_id AS invoice_id,
        unnest(json_extract(doc, '$.Items[*]')) AS item,
        generate_subscripts(json_extract(doc, '$.Items[*]'), 1)::INT AS line_no
    FROM chosen_documents
    WHERE collection_name = 'invoices'
)
SELECT invoice_id, line_no, account_id, invoice_date,
    item ->> 'Name' AS item_name,
    try_cast(coalesce((item ->> '$.Quantity.*')[1], item ->> 'Quantity') AS DOUBLE) AS quantity,
    try_cast(coalesce((item ->> '$.UnitPrice.*')[1], item ->> 'UnitPrice') AS DOUBLE) AS unit_price,
    quantity * unit_price AS item_gross,
    item ->> '$.Discount.Type' AS discount_type,
    try_cast(coalesce((item ->> '$.Discount.Value.*')[1], item ->> '$.Discount.Value') AS DOUBLE) AS discount_value
FROM entries JOIN load_invoices USING (invoice_id)

SELECT doc_id AS invoice_id,
    doc ->> 'AccountId' AS account_id,
    epoch_ms(try_cast(doc ->> '/Date/$date/$numberLong' AS BIGINT)) AS invoice_date,
    epoch_ms(try_cast(doc ->> '/CreatedTime/$date/$numberLong' AS BIGINT)) AS created_time,
    try_cast(coalesce((doc ->> '$.TotalAmount.*')[1], doc ->> 'TotalAmount') AS DOUBLE) AS total_amount,
    doc ->> 'CurrencyCode' AS currency_code,
    coalesce(doc ->> 'ClientId', doc ->> '$.Client.CatalogId') AS client_id,
    doc ->> 'Notes' AS notes,
    len(json_extract(doc, '$.Items[*]'))::INT AS line_item_count,
    [name FOR name IN (doc ->> '$.Items[*].Name') IF name <> ''] AS item_names
FROM chosen_documents
WHERE collection_name = 'invoices' AND (doc ->> 'IsDeleted') IS DISTINCT FROM 'true'

SELECT doc_id AS estimate_id,
    doc ->> 'AccountId' AS account_id,
    epoch_ms(try_cast(doc ->> '/Date/$date/$numberLong' AS BIGINT)) AS estimate_date,
    doc ->> 'InvoiceId' AS invoice_id,
    (doc ->> 'InvoiceId') IS NOT NULL OR doc_id IN (SELECT i.invoice_id FROM load_invoices i) AS converted
FROM chosen_documents
WHERE collection_name = 'estimates' AND (doc ->> 'IsDeleted') IS DISTINCT FROM 'true'

SELECT doc_id AS account_id,
    doc ->> 'BusinessName' AS business_name,
    epoch_ms(try_cast(doc ->> '/CreatedTime/$date/$numberLong' AS BIGINT)) AS created_time,
    doc ->> 'CurrencyCode' AS currency_code,
    doc ->> 'TimeZone' AS time_zone,
    (doc ->> 'IsTechnical') IS NOT DISTINCT FROM 'true' AS is_technical
FROM chosen_documents
WHERE collection_name = 'accounts' AND (doc ->> 'IsDeleted') IS DISTINCT FROM 'true'

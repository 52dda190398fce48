SELECT doc_id AS client_doc_id,
    doc ->> 'AccountId' AS account_id,
    replace(lower(string_split(doc_id, '|')[2]), '-', '') AS client_key,
    [{name: (entry ->> 'Name'), address: (entry ->> 'Address')} FOR entry IN json_extract(doc, '$.Info[*]')] AS info
FROM chosen_documents
WHERE collection_name = 'clients' AND (doc ->> 'DeletedAt') IS NULL

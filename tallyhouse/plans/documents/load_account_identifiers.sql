SELECT doc_id AS account_id,
    doc ->> 'UserId' AS user_id,
    upper(doc ->> 'FirebaseId') AS firebase_id,
    upper(doc ->> 'Idfa') AS idfa,
    doc ->> 'AppsflyerId' AS appsflyer_id,
    doc ->> 'VendorId' AS vendor_id
FROM chosen_documents
WHERE collection_name = 'accountIdentifiers'

SELECT snapshot_id,
    doc_id AS master_user_id,
    try_cast(doc ->> '/DeletedAt/$date/$numberLong' AS BIGINT) IS NOT NULL AS user_deleted,
    [{
        platform_user_id: (link ->> 'PlatformId'),
        public_id: CASE WHEN coalesce((link ->> '$.Platform.*')[1], link ->> 'Platform') = '3'
            THEN link ->> 'PlatformId' ELSE left(link ->> 'PlatformId', 25) END,
        platform: try_cast(coalesce((link ->> '$.Platform.*')[1], link ->> 'Platform') AS INT),
        product: (link ->> 'Product'),
        is_first_link: CASE link ->> 'IsFirstLink' WHEN 'true' THEN true WHEN 'false' THEN false END,
        created_at: epoch_ms(try_cast(link ->> '/CreatedAt/$date/$numberLong' AS BIGINT))
    } FOR link IN json_extract(doc, '$.PlatformUserLinks[*]')] AS links,
    [{
        account_id: (entry ->> 'AccountId'),
        assigned_by: (entry ->> '$.OwnedAccountMeta.AssignedBy.PlatformId')
    } FOR entry IN json_extract(doc, '$.OwnedAccounts[*]')] AS accounts
FROM kept_documents
WHERE collection_name = 'masterUser'

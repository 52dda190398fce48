WITH entries AS (
    SELECT doc_id AS master_user_id, unnest(doc ->> '$.OwnedAccounts[*].AccountId') AS account_id, 'owned' AS role
    FROM chosen_documents WHERE collection_name = 'masterUser'
    UNION ALL
    SELECT doc_id, unnest(doc ->> '$.MemberAccounts[*].AccountId'), 'member'
    FROM chosen_documents WHERE collection_name = 'masterUser'
)
SELECT master_user_id, account_id, role, user_deleted
FROM entries JOIN load_master_users USING (master_user_id)
WHERE account_id IS NOT NULL

-- The documents of the newest completed export.
SELECT * FROM kept_documents
WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_lines WHERE collection_name = '.complete')

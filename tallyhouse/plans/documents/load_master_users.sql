SELECT * EXCLUDE (snapshot_id) FROM masters_of_each_export
WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_lines WHERE collection_name = '.complete')

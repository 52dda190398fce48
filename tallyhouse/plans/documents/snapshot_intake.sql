WITH complete AS (SELECT snapshot_id FROM snapshot_lines WHERE collection_name = '.complete')
SELECT snapshot_id, collection_name,
    count(*) AS line_count,
    count(DISTINCT doc_id) AS documents,
    count(doc_id) - count(DISTINCT doc_id) AS repeats,
    count(*) - count(doc_id) AS rejected,
    snapshot_id IN (SELECT snapshot_id FROM complete) AS is_complete,
    snapshot_id IS NOT DISTINCT FROM (SELECT max(snapshot_id) FROM complete) AS is_chosen
FROM parsed_lines
GROUP BY snapshot_id, collection_name

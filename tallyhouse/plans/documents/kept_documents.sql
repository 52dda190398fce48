-- The documents of every export, without repeats.
SELECT snapshot_id, collection_name, doc_id, doc
FROM parsed_lines
WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_id, collection_name, doc_id ORDER BY raw_line DESC) = 1

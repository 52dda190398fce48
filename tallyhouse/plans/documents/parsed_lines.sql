-- Every export line, with doc and doc_id set if it is a document.
WITH parsed AS (
    SELECT *, CASE WHEN starts_with(raw_line, '{') AND json_valid(raw_line) THEN raw_line::JSON END AS doc
    FROM snapshot_lines
    WHERE collection_name <> '.complete'
)
SELECT *, CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN doc ->> '_id' END AS doc_id
FROM parsed

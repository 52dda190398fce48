WITH parsed AS (
    SELECT raw_line, CASE WHEN starts_with(raw_line, '{') AND json_valid(raw_line) THEN raw_line::JSON END AS doc
    FROM saved_item_lines
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_lines WHERE collection_name = '.complete')
), kept AS (
    SELECT doc FROM parsed WHERE json_type(doc, '$._id') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY doc ->> '_id' ORDER BY raw_line DESC) = 1
)
SELECT doc ->> '_id' AS item_id,
    doc ->> 'AccountId' AS account_id,
    doc ->> '$.Info.Name' AS name,
    try_cast(coalesce((doc ->> '$.Info.Price.*')[1], doc ->> '$.Info.Price') AS DOUBLE) AS price,
    CASE coalesce((doc ->> '$.Info.Type.*')[1], doc ->> '$.Info.Type')
        WHEN '0' THEN 'none' WHEN '1' THEN 'service' WHEN '2' THEN 'material' END AS item_type,
    CASE coalesce((doc ->> '$.Info.UnitType.*')[1], doc ->> '$.Info.UnitType')
        WHEN '0' THEN 'none' WHEN '1' THEN 'hours' WHEN '2' THEN 'days' END AS unit_type,
    CASE WHEN json_type(doc, '$.Info.Taxable') = 'BOOLEAN' THEN (doc ->> '$.Info.Taxable') = 'true' END AS taxable,
    epoch_ms(try_cast(doc ->> '/CreatedAt/$date/$numberLong' AS BIGINT)) AS created_at
FROM kept
WHERE (doc ->> 'DeletedAt') IS NULL

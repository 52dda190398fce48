-- All invoice lines with their normalised name and their client's address.
WITH places AS (
    SELECT * EXCLUDE (client_doc_id) FROM client_places
    QUALIFY client_doc_id = min(client_doc_id) OVER (PARTITION BY account_id, client_key)
)
SELECT invoice_id, line_no, l.account_id, l.invoice_date,
    nullif(lower(regexp_replace(item_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS name_norm,
    unit_price, client_address, state, state_tier, zip, client_id, currency_code
FROM invoice_line_items l
JOIN load_invoices USING (invoice_id)
LEFT JOIN places p ON p.account_id = l.account_id AND client_key = replace(lower(client_id), '-', '')

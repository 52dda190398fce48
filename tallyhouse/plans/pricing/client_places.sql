-- Each client's first address, and what it says of state and ZIP code.
WITH addresses AS (
    SELECT account_id, client_key, client_doc_id,
        [entry.address FOR entry IN info IF NOT regexp_full_match(entry.address, '[\s\v\x85\pZ]*')][1] AS client_address
    FROM load_clients
), tokenised AS (
    SELECT *, regexp_extract_all(upper(client_address), '[A-Z0-9]+|[^A-Z0-9]+') AS pieces,
        [place FOR place IN range(1, len(pieces) + 1) IF pieces[place] IN string_split(
            'AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS '
            || 'MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY', ' ')] AS codes
    FROM addresses
)
SELECT account_id, client_key, client_doc_id, client_address,
    [pieces[place] FOR place IN codes IF regexp_full_match(pieces[place + 1], '[\s\v\x85\pZ,]+')
        AND regexp_full_match(pieces[place + 2], '[0-9]{5}')][-1] AS before_zip,
    coalesce(before_zip, pieces[codes[-1]]) AS state,
    CASE WHEN before_zip IS NOT NULL THEN 1 WHEN state IS NOT NULL THEN 2 END AS state_tier,
    [piece FOR piece IN pieces IF regexp_full_match(piece, '[0-9]{5}')][-1] AS zip
FROM tokenised

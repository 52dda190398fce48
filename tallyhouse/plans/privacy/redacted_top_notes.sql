-- This dialect has no look-around. A match therefore consumes its neighbours, and each pattern is applied twice.
WITH ranked AS (
    SELECT account_id, notes, count(*) AS uses,
        row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, notes) AS note_rank
    FROM load_invoices
    WHERE account_id IS NOT NULL AND NOT regexp_full_match(notes, '[\s\v\x85\pZ]*')
    GROUP BY account_id, notes
    QUALIFY note_rank <= 20
)
SELECT account_id, note_rank::INT AS note_rank, uses,
    list_reduce(
        [[regexp_replace(regexp_replace(notes, 'https?://[^\s\v\x85\pZ]*', '[URL]', 'g'),
            '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL_ADDRESS]', 'g')]]
        || flatten([[shape, shape] FOR shape IN [
            ['[A-Z]{2}\d{2}[A-Z0-9]{11,30}', 'IBAN_CODE'],
            ['\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}', 'CREDIT_CARD'],
            ['\d{3}-\d{2}-\d{4}', 'US_SSN'],
            ['\(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4}', 'PHONE_NUMBER'],
            ['\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}', 'IP_ADDRESS'],
            ['\d{8,17}', 'US_BANK_NUMBER']]]),
        lambda so_far, shape: [regexp_replace(
            so_far[1], '(^|[^A-Za-z0-9])(?:' || shape[1] || ')($|[^A-Za-z0-9])', '\1[' || shape[2] || ']\2', 'g')]
    )[1] AS redacted
FROM ranked

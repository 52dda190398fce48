WITH errors AS (
    SELECT ts, account_id, ts::DATE AS log_day,
        [lower(regexp_replace(piece, '[^A-Za-z]', '', 'g'))
            FOR piece IN regexp_split_to_array(regexp_replace(message, '''[^'']*''|"[^"]*"|\([^)]*\)', ' ', 'g'),
                '[\s\v]')
            IF NOT regexp_matches(piece, '[0-9]') AND regexp_matches(piece, '[A-Za-z]')] AS words,
        coalesce('issue:' || issue_id, 'frame:' || error_type || '@' || top_frame,
            'text:' || coalesce(array_to_string(words, ' '), '')) AS signature
    FROM distinct_logs WHERE severity = 'ERROR'
)
SELECT sha256(signature) AS fingerprint, log_day, signature, count(*) AS hits, count(DISTINCT account_id) AS accounts,
    max(own_hits) AS top_account_hits, min(min(ts)) OVER (PARTITION BY signature) AS first_seen
FROM (SELECT *, count(account_id) OVER (PARTITION BY signature, log_day, account_id) AS own_hits FROM errors)
GROUP BY log_day, signature

WITH cohort AS (
    SELECT account_id, regexp_replace(specialization, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trade
    FROM scored_evidence
    WHERE tier = 'strong' AND industry = 'other' AND lower(trade) NOT IN ('', 'unspecified')
), examples AS (
    SELECT * FROM cohort QUALIFY row_number() OVER (PARTITION BY trade ORDER BY account_id) <= 5
), names AS (
    SELECT trade, string_agg(DISTINCT business_name, ' | ' ORDER BY business_name) AS joined
    FROM examples JOIN load_accounts USING (account_id) WHERE business_name <> '' GROUP BY 1
), met AS (
    SELECT trade, regexp_replace(item.name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
        min((account_id, place)) AS first_met
    FROM (SELECT trade, account_id, unnest(top_item_names) AS item, generate_subscripts(top_item_names, 1) AS place
        FROM examples JOIN account_metrics_rebuild USING (account_id))
    GROUP BY ALL
), items AS (
    SELECT trade, array_to_string(list(name ORDER BY first_met)[:5], ' | ') AS joined FROM met
    WHERE name <> '' GROUP BY 1
)
SELECT trade AS specialization, accounts, accounts / (SELECT count(*) FROM cohort) AS cohort_share,
    regexp_replace(coalesce(names.joined, ''), '[\t\n]', ' ', 'g') AS example_names,
    regexp_replace(coalesce(items.joined, ''), '[\t\n]', ' ', 'g') AS example_items
FROM (SELECT trade, count(*) AS accounts FROM cohort GROUP BY 1)
LEFT JOIN names USING (trade) LEFT JOIN items USING (trade)
WHERE accounts >= 5

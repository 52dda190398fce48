WITH named AS (
    SELECT *, ['on_site_work', 'labour_billing', 'scheduling', 'recurring_billing', 'complex_multi_line_jobs',
        'contract_based_billing'] AS flag_names
    FROM graded_cases
)
SELECT judge, 'flag' AS kind, name, count(claim) AS cases,
    coalesce(avg((truth = claim)::INT), 0) AS accuracy,
    coalesce(avg(truth::INT) FILTER (claim), 0) AS flag_precision,
    coalesce(avg(claim::INT) FILTER (truth), 0) AS flag_recall,
    count(*) FILTER (claim AND NOT truth) AS over_count, count(*) FILTER (truth AND NOT claim) AS under_count,
    accuracy >= 0.85 AS passed
FROM (SELECT judge, unnest(flag_names) AS name, unnest(flags) AS truth, unnest(said_flags) AS claim FROM named)
GROUP BY judge, name
UNION ALL
SELECT judge, 'dim', name, count(*),
    count(*) FILTER (CASE WHEN name IN flag_names
        THEN flags[list_position(flag_names, name)] = said_flags[list_position(flag_names, name)]
        ELSE industry = said_industry END) / count(*) AS accuracy,
    NULL, NULL, NULL, NULL, accuracy >= 0.8
FROM (SELECT *, unnest(CASE WHEN list_count(dims) > 0 THEN list_distinct(dims) ELSE ['(none)'] END) AS name FROM named)
GROUP BY judge, name

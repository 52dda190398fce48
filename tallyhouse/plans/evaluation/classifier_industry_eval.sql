WITH per_industry AS (
    SELECT judge, count(*) FILTER (said_industry = industry) AS hits, hits / count(*) AS recall,
        hits / nullif((SELECT count(*) FROM graded_cases o WHERE o.judge = g.judge AND o.said_industry = g.industry), 0)
            AS exactness
    FROM graded_cases g GROUP BY judge, industry
), f1 AS (
    SELECT judge, avg(coalesce(2 * exactness * recall / nullif(exactness + recall, 0), 0)) AS macro_f1
    FROM per_industry GROUP BY 1
)
SELECT judge, count(*) AS cases, count(*) FILTER (NOT answered) AS missing,
    count(*) FILTER (said_industry = industry) / count(*) AS accuracy, macro_f1,
    count(*) FILTER (said_industry = industry AND said_flags = flags) / count(*) AS exact_match,
    accuracy >= 0.9 AS passed
FROM graded_cases JOIN f1 USING (judge)
GROUP BY judge, macro_f1

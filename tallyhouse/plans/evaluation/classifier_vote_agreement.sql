WITH votes AS (
    SELECT account_id, judge, first(industry ORDER BY runs DESC, newest DESC) AS vote, count(*) > 1 AS unstable
    FROM (SELECT account_id, judge, industry, count(DISTINCT judged_at) AS runs, max(judged_at) AS newest
        FROM fit_verdicts WHERE judge IN ('model_a', 'model_b', 'model_c') AND industry IS NOT NULL GROUP BY ALL)
    GROUP BY 1, 2
)
SELECT account_id,
    min(vote) FILTER (judge = 'model_a') AS vote_a,
    min(vote) FILTER (judge = 'model_b') AS vote_b,
    min(vote) FILTER (judge = 'model_c') AS vote_c,
    (count(*) FILTER (unstable))::INT AS unstable_judges,
    count(DISTINCT vote)::INT AS distinct_votes,
    count(*) = 3 AND distinct_votes = 1 AS unanimous,
    CASE WHEN distinct_votes < count(*) THEN mode(vote) END AS majority
FROM votes GROUP BY 1

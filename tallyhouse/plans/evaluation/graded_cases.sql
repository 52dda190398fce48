-- Every case for every classifier, with that one's answer if it gave any.
SELECT cases.*, v.judged_at IS NOT NULL AS answered, v.industry AS said_industry,
    CASE WHEN answered THEN [flag IS TRUE FOR flag IN [on_site_work, labour_billing, scheduling, recurring_billing,
        complex_multi_line_jobs, contract_based_billing]] END AS said_flags
FROM (SELECT *, unnest((SELECT list(DISTINCT judge) FROM fit_verdicts WHERE judge <> 'human')) AS judge
    FROM labelled_cases) cases
LEFT JOIN latest_verdicts v USING (account_id, judge)

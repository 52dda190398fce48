SELECT tier AS current_tier,
    CASE WHEN plain >= 65 THEN 'strong' WHEN plain >= 30 THEN 'weak' ELSE 'none' END AS proposed_tier,
    count(*) AS accounts
FROM (SELECT tier, list_dot_product(signals, [40, 25, 15, 10, 15, 10, 10, 5, 0]) AS plain FROM scored_evidence)
GROUP BY ALL

SELECT account_id, (('0x' || left(sha256(account_id || 'fit_rollout_v2'), 8))::BIGINT % 100)::INT AS bucket,
    CASE WHEN bucket < 10 THEN 'control' ELSE 'treatment' END AS cohort, tier,
    (bucket >= 10 AND tier IN ('strong', 'weak')) IS TRUE AS show_proposal
FROM load_accounts LEFT JOIN fit_scoring USING (account_id)
WHERE NOT is_technical

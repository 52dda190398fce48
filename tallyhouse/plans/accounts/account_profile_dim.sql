WITH homes AS (
    SELECT account_id, before_zip AS state FROM client_places WHERE before_zip IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, before_zip) = 1
), judged AS (
    SELECT account_id, industry, specialization, recurring_billing IS TRUE AS is_recurring
    FROM latest_verdicts WHERE judge = 'model_a'
)
SELECT account_id, judged.industry, specialization, is_recurring, nullif(o.industry, '') AS onboarding_industry,
    nullif(team_size, '') AS team_size, nullif(job_mix, '') AS job_mix, state
FROM load_accounts LEFT JOIN judged USING (account_id) LEFT JOIN onboarding_answers o USING (account_id)
    LEFT JOIN homes USING (account_id)
WHERE NOT is_technical

WITH pool AS (
    SELECT account_id, industry, difficulty,
        row_number() OVER (PARTITION BY industry ORDER BY difficulty DESC, sha1(account_id) DESC) <= 8 AS in_quota
    FROM latest_verdicts
    WHERE judge = 'model_a' AND industry IS NOT NULL AND difficulty >= 1
        AND account_id NOT IN (SELECT account_id FROM fit_verdicts WHERE judge = 'human')
)
SELECT account_id,
    (row_number() OVER (ORDER BY in_quota DESC,
        in_quota AND industry IN ('cleaning', 'landscaping', 'lawn_care_maintenance', 'pool_spa_service'),
        CASE WHEN in_quota THEN industry END, difficulty DESC, sha1(account_id) DESC))::INT AS pick_no,
    industry, difficulty, CASE WHEN in_quota THEN 'quota' ELSE 'top_up' END AS picked_by,
    list_aggregate([item.name || ' x' || item.count FOR item IN top_item_names], 'string_agg', ' | ') AS item_summary
FROM pool LEFT JOIN account_metrics_rebuild USING (account_id)
QUALIFY pick_no <= 200

WITH judged AS (
    SELECT account_id, judged_at, prompt_version FROM fit_verdicts
    WHERE judge = 'model_a' AND judged_at < '2026-07-01'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY judged_at DESC) = 1
), counts AS (
    SELECT account_id, name, count(*) FILTER (created_time < judged_at) AS earlier,
        count(*) FILTER (created_time < '2026-07-01') AS today
    FROM (SELECT account_id, created_time, unnest(item_names) AS name FROM load_invoices)
    LEFT JOIN judged USING (account_id)
    GROUP BY ALL
), payloads AS (
    SELECT account_id,
        (list({name: name, count: earlier} ORDER BY earlier DESC, name) FILTER (earlier > 0))[:50] AS judged_payload,
        (list({name: name, count: today} ORDER BY today DESC, name) FILTER (today > 0))[:50] AS payload
    FROM counts GROUP BY 1
)
SELECT account_id, judged_at,
    CASE WHEN judged_at IS NULL THEN 'new'
        WHEN prompt_version IS DISTINCT FROM 7 OR judged_payload IS DISTINCT FROM payload THEN 'rejudge'
        WHEN judged_at + INTERVAL 90 DAY < '2026-07-01' THEN 'extend' ELSE 'keep' END AS action,
    CASE action WHEN 'keep' THEN judged_at ELSE TIMESTAMPTZ '2026-07-01' END + INTERVAL 90 DAY AS expires_at,
    sha256(CASE WHEN payload IS NULL THEN '{}' ELSE to_json({payload: payload})::VARCHAR END) AS input_hash
FROM account_metrics_rebuild LEFT JOIN judged USING (account_id) LEFT JOIN payloads USING (account_id)
WHERE coalesce(created_time < '2026-04-02', true) AND account_id NOT IN (
    SELECT account_id FROM service_jobs WHERE is_deleted IS NOT TRUE AND completed_time >= '2026-04-02')

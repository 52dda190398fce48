WITH calls AS (
    SELECT *, status_code BETWEEN 200 AND 299 AS ok,
        NOT ok AND error_code IN ('user_already_in_tenant', 'invitation_token_already_accepted', 'magic_link_used')
            AS benign,
        count(error_code) OVER (PARTITION BY route, ok, error_code) AS uses
    FROM distinct_logs WHERE http_method = 'POST' AND status_code IS NOT NULL AND starts_with(route, '/api/invitations')
)
SELECT route, count(*) AS attempts, count(*) FILTER (ok) AS status_2xx,
    count(*) FILTER (status_code = 400) AS status_400, count(*) FILTER (status_code = 403) AS status_403,
    attempts - status_2xx - status_400 - status_403 AS status_other,
    count(*) FILTER (benign) AS harmless,
    count(DISTINCT master_user_id) AS workers,
    count(DISTINCT master_user_id) FILTER (ok) AS workers_succeeded,
    workers - count(DISTINCT master_user_id) FILTER (ok OR benign) AS workers_failed,
    first(error_code ORDER BY uses DESC, error_code) FILTER (NOT ok) AS top_error,
    nullif(max(uses) FILTER (NOT ok), 0) / (attempts - status_2xx) AS top_error_share
FROM calls GROUP BY 1

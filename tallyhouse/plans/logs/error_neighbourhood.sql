SELECT a.log_id, a.account_id, a.ts,
    count(*) FILTER (n.ts < a.ts) AS rows_before,
    count(*) FILTER (n.ts >= a.ts) AS rows_after,
    count(*) FILTER (n.severity = 'ERROR') AS other_errors,
    arg_max(n.route, (n.ts, n.log_id)) FILTER (n.ts < a.ts) AS previous_route,
    min(n.ts) FILTER (n.ts > a.ts AND n.route = a.route AND n.status_code BETWEEN 200 AND 299) AS recovered_at
FROM distinct_logs a
LEFT JOIN distinct_logs n ON n.account_id = a.account_id AND n.log_id <> a.log_id
    AND epoch_us(n.ts) BETWEEN epoch_us(a.ts) - 1800000000 AND epoch_us(a.ts) + 1800000000
WHERE a.severity = 'ERROR' AND a.account_id IS NOT NULL
GROUP BY ALL

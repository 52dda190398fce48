-- Each request once for every sliding five-minute window that holds it.
SELECT *, coalesce(route, '') IN ('/health', '/', '') AS is_probe,
    date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
FROM distinct_logs WHERE status_code IS NOT NULL AND container LIKE '%-api'

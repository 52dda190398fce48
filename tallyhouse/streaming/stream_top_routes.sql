WITH busiest AS (
    SELECT window_start, route, count(*) AS requests, list(elapsed_ms) AS times,
        (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, route))::INT AS route_rank
    FROM windowed_requests
    WHERE container = 'invoices-api' AND NOT is_probe AND isfinite(elapsed_ms) AND minute(window_start) % 5 = 0
    GROUP BY 1, 2 QUALIFY route_rank <= 10
), buckets AS (
    SELECT *, len([t FOR t IN times IF t <= low AND low > 0]) AS below, len([t FOR t IN times IF t <= high]) AS through
    FROM (SELECT *, unnest([0, 5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000]) AS low,
        unnest([5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000]) AS high FROM busiest)
)
SELECT window_start, route_rank, route, requests, requests / 300 AS per_second,
    coalesce(arg_min(low + (high - low) * (0.95 * requests - below) / nullif(through - below, 0), high)
        FILTER (through >= 0.95 * requests), 10000) AS p95_ms
FROM buckets GROUP BY 1, 2, 3, 4

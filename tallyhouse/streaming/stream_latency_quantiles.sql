-- The job's quantiles are estimates; up to a few hundred requests a window they are these exact ones.
SELECT window_start, count(*) AS requests, quantile_disc(elapsed_ms, 0.5) AS p50_ms,
    quantile_disc(elapsed_ms, 0.95) AS p95_ms, quantile_disc(elapsed_ms, 0.99) AS p99_ms
FROM windowed_requests WHERE container = 'invoices-api' AND NOT is_probe AND isfinite(elapsed_ms) GROUP BY 1

WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY ts, log_id) AS place,
        row_number() OVER (PARTITION BY trace_id, container ORDER BY ts, log_id) = 1 AS enters
    FROM distinct_logs WHERE trace_id IS NOT NULL
), failed AS (
    SELECT *, min(place) FILTER (severity = 'ERROR') OVER (PARTITION BY trace_id) AS failure
    FROM numbered QUALIFY failure IS NOT NULL
)
SELECT trace_id, count(*) AS log_rows, count(*) FILTER (severity = 'ERROR') AS errors,
    list(container ORDER BY place) FILTER (enters) AS containers,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000 AS span_ms,
    arg_min(account_id, place) AS account_id,
    min(log_id) FILTER (place = failure) AS first_error_id,
    min(container) FILTER (place = failure) AS first_error_container,
    arg_max(message, place) FILTER (place < failure) AS preceding_message
FROM failed GROUP BY 1

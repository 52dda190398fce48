SELECT container, window_start, count(*) AS requests, count(*) FILTER (NOT is_probe) / 300 AS per_second,
    avg((status_code BETWEEN 500 AND 599)::INT) AS error_ratio
FROM windowed_requests GROUP BY ALL

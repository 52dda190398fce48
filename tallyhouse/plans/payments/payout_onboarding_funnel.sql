SELECT cut, segment, stage, count(*) AS attempts,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY cut, segment) AS percent,
    quantile_cont(waited, 0.1) FILTER (waited >= 0) AS minutes_p10,
    quantile_cont(waited, 0.5) FILTER (waited >= 0) AS minutes_p50,
    quantile_cont(waited, 0.9) FILTER (waited >= 0) AS minutes_p90
FROM (SELECT stage, (epoch_us(tos_accepted_at) - epoch_us(created)) / 6e7 AS waited,
        unnest(['all', 'month', 'country']) AS cut,
        unnest(['all', strftime(created, '%Y-%m'), coalesce(country, 'unknown')]) AS segment
    FROM payout_stages)
GROUP BY 1, 2, 3

WITH usable AS (SELECT * FROM price_training_extract WHERE slice <> 'suppressed'),
ranged AS (
    SELECT *, coalesce(own, (SELECT quantile_cont(log_price, [0.25, 0.75]) FROM usable WHERE split = 'train')) AS ends
    FROM usable
    LEFT JOIN (SELECT name_norm, quantile_cont(log_price, [0.25, 0.75]) AS own FROM usable WHERE split = 'train'
        GROUP BY 1) USING (name_norm)
), scored AS (
    SELECT split, slice, greatest(ends[1] - log_price, log_price - ends[2]) AS score FROM ranged WHERE ends IS NOT NULL
), tested AS (
    SELECT score, unnest([slice, 'all']) AS slice,
        (SELECT coalesce(round(list(score ORDER BY score)[ceil((count(*) + 1) / 2)::BIGINT], 9), 0)
            FROM scored WHERE split = 'calibration') AS correction
    FROM scored WHERE split = 'test'
)
SELECT slice, count(*) AS lines, correction, avg((score <= 1e-8)::INT) AS coverage_before,
    avg((score <= correction + 1e-8)::INT) AS coverage_after
FROM tested GROUP BY ALL

WITH cells AS (
    SELECT (('0x' || left(sha256(account_id), 8))::BIGINT % 100 % 5)::INT AS fold, zip, count(*) AS lines,
        sum(ln(unit_price)) AS target
    FROM price_line_items WHERE zip IS NOT NULL GROUP BY ALL
), prefixes AS (
    SELECT fold, left(zip, digits) AS prefix, sum(lines) AS n, sum(target) AS s
    FROM (SELECT *, unnest([0, 1, 3, 5]) AS digits FROM cells) GROUP BY ALL
), levels AS (
    SELECT c.fold, zip, lines, digits, coalesce(sum(p.n), 0) AS n, coalesce(sum(p.s), 0) AS s
    FROM (SELECT *, unnest([0, 1, 3, 5]) AS digits FROM cells) c
    LEFT JOIN prefixes p ON p.prefix = left(zip, digits) AND p.fold <> c.fold
    GROUP BY ALL
), listed AS (
    SELECT fold, zip, lines, coalesce(max(digits) FILTER (n > 0), 0) AS prefix_used,
        list(n ORDER BY digits) AS n, list(s ORDER BY digits) AS s
    FROM levels GROUP BY ALL
)
SELECT fold, zip, lines, prefix_used,
    (s[4] + 20 * (s[3] + 20 * (s[2] + 20 * s[1] / nullif(n[1], 0)) / (n[2] + 20)) / (n[3] + 20)) / (n[4] + 20)
        AS encoding
FROM listed

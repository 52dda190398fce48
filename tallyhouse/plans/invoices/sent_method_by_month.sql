SELECT month_start, coalesce(way, 'None') AS method, count(*) AS invoices,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS month_share,
    count(DISTINCT platform_user_id) AS persons
FROM sent_invoices
GROUP BY 1, 2

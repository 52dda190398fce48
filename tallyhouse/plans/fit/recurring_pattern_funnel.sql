WITH billed AS (
    SELECT * FROM load_invoices WHERE account_id IS NOT NULL AND client_id IS NOT NULL AND total_amount > 0
), lines AS (
    SELECT invoice_id, billed.account_id, client_id, item_name, unit_price
    FROM billed JOIN invoice_line_items USING (invoice_id) WHERE item_name <> ''
), gaps AS (
    SELECT *, (epoch_us(invoice_date)
        - lag(epoch_us(invoice_date)) OVER (PARTITION BY account_id, client_id ORDER BY invoice_date)) // 86400000000
            AS gap
    FROM billed WHERE invoice_date IS NOT NULL
), members AS (
    SELECT 'repeat_client' AS pattern, account_id, invoice_id FROM billed
    QUALIFY count(*) OVER (PARTITION BY account_id, client_id) > 1
    UNION SELECT 'same_amount', account_id, invoice_id FROM billed
    QUALIFY count(*) OVER (PARTITION BY account_id, client_id, total_amount) > 1
    UNION SELECT 'same_receipt', account_id, invoice_id FROM billed
    QUALIFY count(*) OVER (PARTITION BY account_id, client_id, total_amount, item_names) > 1
    UNION SELECT 'same_item', account_id, invoice_id FROM lines
    QUALIFY count(DISTINCT invoice_id) OVER (PARTITION BY account_id, client_id, item_name) > 1
    UNION SELECT 'same_item_price', account_id, invoice_id FROM lines WHERE unit_price IS NOT NULL
    QUALIFY count(DISTINCT invoice_id) OVER (PARTITION BY account_id, client_id, item_name, unit_price) > 1
    UNION SELECT 'regular_cadence', account_id, invoice_id FROM gaps
    WINDOW client AS (PARTITION BY account_id, client_id)
    QUALIFY count(*) OVER client >= 3 AND avg(gap) OVER client BETWEEN 5 AND 400
        AND stddev_pop(gap) OVER client <= avg(gap) OVER client / 2 + 1e-9
), audiences AS (
    SELECT *, 'all' AS audience FROM members
    UNION ALL SELECT *, 'subscribed' FROM members
    WHERE account_id IN (SELECT account_id FROM account_current_plan WHERE is_active)
)
SELECT pattern, audience, count(DISTINCT account_id) AS accounts, count(invoice_id) AS invoices
FROM (SELECT pattern, unnest(['all', 'subscribed']) AS audience FROM unnest(
    ['repeat_client', 'same_amount', 'same_receipt', 'same_item', 'same_item_price', 'regular_cadence']) t(pattern))
LEFT JOIN audiences USING (pattern, audience)
GROUP BY ALL

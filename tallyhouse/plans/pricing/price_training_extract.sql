SELECT invoice_id, line_no, account_id, name_norm, name_id,
    CASE suppress WHEN true THEN 'suppressed' WHEN false THEN 'shown' ELSE 'unseen' END AS slice, state,
    month(invoice_date)::INT AS month_no,
    round(sin(2 * pi() * month_no / 12), 9) AS month_sin, round(cos(2 * pi() * month_no / 12), 9) AS month_cos,
    unit_price, ln(unit_price) AS log_price,
    CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'calibration' ELSE 'test' END AS split
FROM (SELECT *, ('0x' || left(sha256(account_id), 8))::BIGINT % 100 AS bucket FROM price_line_items)
LEFT JOIN price_name_vocabulary USING (name_norm)
WHERE state IS NOT NULL

SELECT account_id, bucket, coalesce(e.currency_code, a.currency_code, 'USD') AS currency, count(*) AS estimates,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM live_estimates e LEFT JOIN load_accounts a USING (account_id),
    unnest(['total', 'open', 'draft', 'sent', 'approved', 'canceled', 'done']) AS buckets(bucket)
WHERE CASE bucket WHEN 'total' THEN true WHEN 'open' THEN status IN ('Draft', 'Sent', 'Approved')
    ELSE status = upper(bucket[1]) || bucket[2:] END
GROUP BY ALL

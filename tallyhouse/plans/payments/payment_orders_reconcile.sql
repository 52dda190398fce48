SELECT wanted.id, CASE WHEN held.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    wanted.account_id, wanted.amount, wanted.currency, held.status_name AS old_status_name,
    coalesce(MAP {1: 'NotStarted', 2: 'IsProcessing', 3: 'Succeeded', 4: 'Failed'}[status], 'Unknown') AS status_name,
    held.updated_at AS old_updated_at, wanted.updated_at,
    wanted.updated_at + INTERVAL 2 DAY < (SELECT coalesce(max(updated_at), '2024-04-10') FROM payment_orders_sync)
        AS was_missed
FROM final_orders wanted
LEFT JOIN payment_orders_sync held ON held.id = wanted.id
WHERE held.updated_at IS DISTINCT FROM wanted.updated_at

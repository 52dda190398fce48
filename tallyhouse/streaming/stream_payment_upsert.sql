SELECT id, account_id, status, entity_type, amount, currency_code, fee_amount, client_fee_amount, updated_at
FROM final_orders

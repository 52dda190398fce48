SELECT *,
    coalesce([plan FOR plan IN ['fsm_business', 'fsm_team', 'fsm_solo', 'invoicing', 'premium', 'plus']
        IF contains(lower(product_id), plan)][1], 'unknown') AS product_type,
    list_position(['unknown', 'plus', 'premium', 'invoicing', 'fsm_solo', 'fsm_team', 'fsm_business'], product_type) - 1
        AS tier_priority
FROM subscriptions_by_day LEFT JOIN subscriber_directory USING (subscriber_id)

SELECT *, CASE
    WHEN charges_enabled THEN 'connected'
    WHEN details_submitted AND ever_charged THEN 'restricted_later'
    WHEN details_submitted THEN 'never_enabled'
    WHEN coalesce(len(capabilities), 0) = 0 THEN 'never_started'
    WHEN list_contains(currently_due, 'business_profile.product_description') THEN 'left_at_business'
    WHEN len([f FOR f IN currently_due IF f LIKE 'individual.%' OR f LIKE 'company.%']) > 0 THEN 'left_at_identity'
    WHEN list_contains(currently_due, 'external_account') THEN 'left_at_bank'
    ELSE 'left_at_terms' END AS stage
FROM payout_accounts

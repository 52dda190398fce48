SELECT account_id, industry, dims,
    [on_site_work, labour_billing, scheduling, recurring_billing, complex_multi_line_jobs, contract_based_billing]
        AS flags
FROM latest_verdicts
WHERE judge = 'human' AND list_count(flags) = 6 AND industry IN ('appliance_repair', 'arborist_tree_care', 'cleaning',
    'computers_it', 'electrical', 'flooring', 'general_contracting', 'handyman', 'home_theater', 'hvac', 'junk_removal',
    'landscaping', 'lawn_care_maintenance', 'locksmith', 'mechanical_service', 'painting', 'pest_control', 'plumbing',
    'pool_spa_service', 'renovations', 'roofing', 'security_alarm', 'snow_removal', 'other')

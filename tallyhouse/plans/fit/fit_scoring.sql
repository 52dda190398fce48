SELECT account_id, industry, complex_multi_line_jobs, contract_based_billing, score, tier FROM scored_evidence

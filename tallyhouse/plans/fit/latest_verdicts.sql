SELECT * FROM fit_verdicts QUALIFY row_number() OVER (PARTITION BY account_id, judge ORDER BY judged_at DESC) = 1

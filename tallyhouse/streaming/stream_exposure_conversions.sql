SELECT t.insert_id AS trial_id, s.insert_id AS exposure_id, account_id, t.event_time AS trial_time,
    s.event_time AS shown_time, s.properties ->> 'recommended_offer' AS offer,
        t.properties ->> 'entry_path' AS entry_path
FROM distinct_events t JOIN distinct_events s USING (account_id)
WHERE t.event_type = 'fit_trial_started' AND s.event_type = 'fit.proposal_shown'
    AND s.event_time BETWEEN t.event_time - INTERVAL 30 DAY AND t.event_time

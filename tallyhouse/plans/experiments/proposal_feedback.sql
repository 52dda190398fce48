WITH touches AS (
    SELECT account_id, properties ->> 'recommended_offer' AS offer, event_type[14:] AS kind, event_time
    FROM distinct_events
    WHERE event_type IN ('fit.proposal_shown', 'fit.proposal_clicked', 'fit.proposal_dismissed')
        AND account_id IS NOT NULL AND offer IS NOT NULL
    QUALIFY event_time >= min(event_time) FILTER (kind = 'shown') OVER (PARTITION BY account_id, offer)
), timed AS (
    SELECT *, min(event_time) FILTER (kind = 'clicked') OVER pair AS clicked_at,
        min(event_time) FILTER (kind = 'dismissed') OVER pair AS dismissed_at
    FROM touches WINDOW pair AS (PARTITION BY account_id, offer)
), shown AS (
    SELECT *, CASE WHEN EXISTS (SELECT 1 FROM distinct_events t WHERE t.event_type = 'fit_trial_started'
            AND t.account_id = timed.account_id AND t.event_time >= clicked_at) THEN 'accepted'
        WHEN clicked_at IS NOT NULL THEN 'clicked' WHEN dismissed_at IS NOT NULL THEN 'dismissed'
        ELSE 'ignored' END AS outcome
    FROM timed WHERE kind = 'shown'
)
SELECT offer, count(DISTINCT account_id) AS accounts,
    count(DISTINCT account_id) FILTER (outcome = 'accepted') AS accepted,
    count(DISTINCT account_id) FILTER (outcome = 'clicked') AS clicked,
    count(DISTINCT account_id) FILTER (outcome = 'dismissed') AS dismissed,
    count(DISTINCT account_id) FILTER (outcome = 'ignored') AS ignored,
    count(*) AS showings, count(*) FILTER (event_time > dismissed_at) AS shown_after_dismissal,
    (accepted + clicked) / accounts AS click_rate
FROM shown GROUP BY 1

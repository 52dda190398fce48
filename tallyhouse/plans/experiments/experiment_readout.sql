WITH assigned AS (
    SELECT properties ->> 'experiment_id' AS experiment_id, account_id, event_time AS assigned_at,
        (properties ->> 'cohort') = 'treatment' AS treated
    FROM distinct_events
    WHERE event_type = 'fit.cohort_assigned' AND account_id IS NOT NULL AND experiment_id IS NOT NULL
        AND (properties ->> 'cohort') IN ('control', 'treatment')
    QUALIFY row_number() OVER (PARTITION BY experiment_id, account_id ORDER BY event_time, insert_id) = 1
), trials AS (
    SELECT account_id AS trial_account, event_time AS trial_at,
        (properties ->> 'entry_path') = 'fit_proposal' OR EXISTS (
            SELECT 1 FROM distinct_events s WHERE s.event_type = 'fit.proposal_shown' AND s.account_id = t.account_id
                AND s.event_time BETWEEN t.event_time - INTERVAL 30 DAY AND t.event_time) AS prompted
    FROM distinct_events t WHERE event_type = 'fit_trial_started'
), arms AS (
    SELECT experiment_id,
        count(DISTINCT account_id) FILTER (NOT treated) AS control_n,
        count(DISTINCT account_id) FILTER (treated) AS treatment_n,
        count(DISTINCT trial_account) FILTER (NOT treated) AS control_converted,
        count(DISTINCT trial_account) FILTER (treated) AS treatment_converted,
        count(DISTINCT trial_account) FILTER (treated AND prompted) AS attributed
    FROM assigned
    LEFT JOIN trials ON trial_account = account_id AND trial_at BETWEEN assigned_at AND assigned_at + INTERVAL 30 DAY
    GROUP BY 1
), rates AS (
    SELECT *, 1 / nullif(control_n, 0) + 1 / nullif(treatment_n, 0) AS k, control_converted / nullif(control_n, 0) AS c,
        (control_converted + treatment_converted) / (control_n + treatment_n) AS p
    FROM arms
)
SELECT * EXCLUDE (k, c, p), treatment_converted / nullif(treatment_n, 0) - c AS lift,
    lift / nullif(sqrt(p * (1 - p) * k), 0) AS z, 2.8 * sqrt(c * (1 - c) * k) AS mde,
    CASE WHEN z > 1.96 AND lift >= mde THEN 'win' WHEN z < -1.96 THEN 'loss' ELSE 'no_effect' END AS decision
FROM rates

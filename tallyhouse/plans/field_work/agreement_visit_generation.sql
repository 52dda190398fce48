WITH days AS (
    SELECT *, unnest(generate_series(start_date, least(end_date, DATE '2026-10-03'), INTERVAL 1 DAY))::DATE
        AS local_date
    FROM active_agreements WHERE step >= 1 AND local_minute BETWEEN 0 AND 1439
), picked AS (
    SELECT *, local_date + to_minutes(local_minute) AS wall_clock, timezone(known_zone, wall_clock) AS last_instant
    FROM days
    WHERE CASE freq
        WHEN 'daily' THEN (local_date - start_date) % step = 0
        WHEN 'weekly' THEN list_contains(weekdays, isodow(local_date)::INT)
            AND len([one FOR one IN weekdays IF one BETWEEN 1 AND 7]) = len(weekdays)
            AND (local_date - date_trunc('week', start_date)::DATE) // 7 % step = 0
        WHEN 'monthly' THEN day(local_date) = month_day AND date_diff('month', start_date, local_date) % step = 0 END
)
SELECT job_id, local_date, account_id,
    CASE WHEN timezone(known_zone, last_instant - INTERVAL 1 HOUR) = wall_clock THEN last_instant - INTERVAL 1 HOUR
        ELSE last_instant END AS visit_time
FROM picked
WHERE coalesce(visit_time > planned_through, true) AND visit_time <= '2026-10-01'

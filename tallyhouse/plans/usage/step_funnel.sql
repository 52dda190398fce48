WITH RECURSIVE steps(step_no, step) AS (
    VALUES (1, 'Create invoice'), (2, 'Tap send invoice'), (3, 'Send invoice'), (4, 'Payment received')
), reached(source_project, user_id, step_no, reached_at, waited) AS (
    SELECT source_project, user_id, 1, min(event_time), NULL::DOUBLE
    FROM product_events WHERE event_type = 'Create invoice' AND user_id IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT source_project, user_id, s.step_no, min(event_time), min(epoch_us(event_time) - epoch_us(reached_at)) / 1e6
    FROM reached r JOIN steps s ON s.step_no = r.step_no + 1 JOIN product_events USING (source_project, user_id)
    WHERE event_type = step AND event_time > reached_at GROUP BY 1, 2, 3
)
SELECT source_project, step_no, step, count(user_id) AS users,
    users / nullif(lag(count(user_id)) OVER (PARTITION BY source_project ORDER BY step_no), 0) AS from_previous,
    median(waited) AS median_seconds
FROM (SELECT *, unnest((SELECT list(DISTINCT source_project) FROM reached)) AS source_project FROM steps)
LEFT JOIN reached USING (source_project, step_no)
GROUP BY 1, 2, 3

-- The job's percentiles are estimates; up to a few thousand senders a month they are these exact ones.
SELECT month_start, sum(events)::BIGINT AS events, count(*) AS active_persons, count(sends) AS senders,
    count(sends) / count(*) AS sender_share,
    quantile_disc(sends, 0.5) AS sends_p50, quantile_disc(sends, 0.9) AS sends_p90
FROM (SELECT date_trunc('month', event_time)::DATE AS month_start, platform_user_id, count(*) AS events,
        nullif(count(*) FILTER (event_type = 'Send invoice'), 0) AS sends
    FROM events_resolved WHERE platform_user_id IS NOT NULL GROUP BY ALL)
GROUP BY 1

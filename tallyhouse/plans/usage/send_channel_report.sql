WITH sends AS (
    SELECT e.event_time::DATE AS event_day, platform_user_id,
        CASE WHEN (properties ->> 'application') = 'mail_server' THEN 'email' ELSE 'share' END AS channel,
        row_number() OVER (PARTITION BY platform_user_id ORDER BY e.event_time, insert_id) AS place
    FROM distinct_events e JOIN events_resolved USING (insert_id) WHERE e.event_type = 'Send invoice'
)
SELECT event_day, channel, count(*) AS sends, count(DISTINCT platform_user_id) AS senders,
    count(platform_user_id) FILTER (place = 1) AS first_sends
FROM sends GROUP BY ALL

WITH RECURSIVE attempts AS (
    SELECT insert_id, account_id, event_time, CASE WHEN platform = 'Web' THEN 20 ELSE 100 END AS send_limit,
        (properties ->> 'mail_status') IS DISTINCT FROM 'error' AS delivered,
        row_number() OVER (PARTITION BY account_id ORDER BY event_time, insert_id) AS place
    FROM distinct_events
    WHERE event_type IN ('Send invoice', 'Send estimate') AND account_id IS NOT NULL
        AND (properties ->> 'application') = 'mail_server'
), walked AS (
    SELECT *, []::BIGINT[] AS sent FROM attempts WHERE place = 1
    UNION ALL
    SELECT a.*, [moment FOR moment IN
        CASE WHEN w.delivered AND len(sent) < w.send_limit THEN list_append(sent, epoch_us(w.event_time)) ELSE sent END
        IF moment > epoch_us(a.event_time) - 86400000000]
    FROM walked w JOIN attempts a ON a.account_id = w.account_id AND a.place = w.place + 1
)
SELECT insert_id, account_id, event_time, send_limit, len(sent) AS sent_24h, len(sent) < send_limit AS allowed
FROM walked

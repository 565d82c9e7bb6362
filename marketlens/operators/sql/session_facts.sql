-- One summary row per web session.
WITH ev AS (SELECT DISTINCT * FROM web_events),
a AS (
    SELECT session_id, min(user_id) AS user_id,
           min(CASE WHEN sequence_number = 1 THEN id END) AS first_id,
           min(created_at) AS session_start, max(created_at) AS session_end,
           count(*)::BIGINT AS events,
           count(*) FILTER (WHERE event_type = 'product')::BIGINT AS product_events,
           count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_events,
           count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_events,
           max(sequence_number) AS max_sequence
    FROM ev GROUP BY 1
)
SELECT a.session_id, a.user_id, CASE WHEN a.user_id IS NULL THEN 'Guest' ELSE 'Member' END AS visitor_type,
       f.traffic_source, f.browser, session_start, session_end, events, product_events, cart_events,
       purchase_events, max_sequence, max_sequence = 1 AS is_bounce
FROM a LEFT JOIN ev AS f ON f.id = a.first_id

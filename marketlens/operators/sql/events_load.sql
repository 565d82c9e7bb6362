-- The clean event table: one row per distinct id plus its UTC date.
SELECT DISTINCT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code,
       browser, traffic_source, uri, event_type, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM web_events

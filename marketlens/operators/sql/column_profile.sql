-- Type and present/missing counts of every web_events column.
SELECT column_name, data_type, non_null_count, null_count FROM (
    SELECT 1 AS k, 'id' AS column_name, 'bigint' AS data_type, count(id)::BIGINT AS non_null_count, (count(*) - count(id))::BIGINT AS null_count FROM web_events
    UNION ALL SELECT 2, 'user_id', 'bigint', count(user_id), count(*) - count(user_id) FROM web_events
    UNION ALL SELECT 3, 'sequence_number', 'bigint', count(sequence_number), count(*) - count(sequence_number) FROM web_events
    UNION ALL SELECT 4, 'session_id', 'string', count(session_id), count(*) - count(session_id) FROM web_events
    UNION ALL SELECT 5, 'created_at', 'timestamp', count(created_at), count(*) - count(created_at) FROM web_events
    UNION ALL SELECT 6, 'ip_address', 'string', count(ip_address), count(*) - count(ip_address) FROM web_events
    UNION ALL SELECT 7, 'city', 'string', count(city), count(*) - count(city) FROM web_events
    UNION ALL SELECT 8, 'state', 'string', count(state), count(*) - count(state) FROM web_events
    UNION ALL SELECT 9, 'postal_code', 'string', count(postal_code), count(*) - count(postal_code) FROM web_events
    UNION ALL SELECT 10, 'browser', 'string', count(browser), count(*) - count(browser) FROM web_events
    UNION ALL SELECT 11, 'traffic_source', 'string', count(traffic_source), count(*) - count(traffic_source) FROM web_events
    UNION ALL SELECT 12, 'uri', 'string', count(uri), count(*) - count(uri) FROM web_events
    UNION ALL SELECT 13, 'event_type', 'string', count(event_type), count(*) - count(event_type) FROM web_events
)
ORDER BY k

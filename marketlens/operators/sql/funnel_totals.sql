-- The funnel's nine measures over the whole period.
WITH s AS (
    SELECT session_id, min(created_at) AS f,
           bool_or(event_type = 'product') AS hv, bool_or(event_type = 'cart') AS hc,
           bool_or(event_type = 'purchase') AS hp
    FROM web_events GROUP BY 1
),
k AS (SELECT * FROM s WHERE f > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND f < TIMESTAMPTZ '2023-10-01 00:00:00+00'),
a AS (
    SELECT count(*)::BIGINT AS t, count(*) FILTER (WHERE hv)::BIGINT AS v,
           count(*) FILTER (WHERE hc)::BIGINT AS c, count(*) FILTER (WHERE hp)::BIGINT AS p
    FROM k
)
SELECT * FROM (
    SELECT 'total_session' AS metric, t::DOUBLE AS value FROM a
    UNION ALL SELECT 'sessions_view_product', v::DOUBLE FROM a
    UNION ALL SELECT 'sessions_add_to_cart', c::DOUBLE FROM a
    UNION ALL SELECT 'sessions_purchase', p::DOUBLE FROM a
    UNION ALL SELECT 'add_to_cart_rate', CASE WHEN (v) <> 0 THEN sign(c) * ((abs(c) * 20000 + (v)) // (2 * (v))) / 10000.0 END::DOUBLE FROM a
    UNION ALL SELECT 'leave_product_page_rate', CASE WHEN (v) <> 0 THEN sign(v - c) * ((abs(v - c) * 20000 + (v)) // (2 * (v))) / 10000.0 END::DOUBLE FROM a
    UNION ALL SELECT 'purchase_rate', CASE WHEN (c) <> 0 THEN sign(p) * ((abs(p) * 20000 + (c)) // (2 * (c))) / 10000.0 END::DOUBLE FROM a
    UNION ALL SELECT 'cart_abandon_rate', CASE WHEN (c) <> 0 THEN sign(c - p) * ((abs(c - p) * 20000 + (c)) // (2 * (c))) / 10000.0 END::DOUBLE FROM a
    UNION ALL SELECT 'conversion_rate', CASE WHEN (v) <> 0 THEN sign(p) * ((abs(p) * 20000 + (v)) // (2 * (v))) / 10000.0 END::DOUBLE FROM a
)

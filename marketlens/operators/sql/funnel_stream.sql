-- Monthly funnel of everything ingested by the event stream (same result as the batch funnel).
WITH ev AS (
    SELECT DISTINCT id, session_id, created_at, event_type FROM web_events
),
sessions AS (
    SELECT session_id,
           min(created_at) AS first_ts,
           bool_or(event_type = 'product') AS has_view,
           bool_or(event_type = 'cart') AS has_cart,
           bool_or(event_type = 'purchase') AS has_purchase
    FROM ev
    GROUP BY session_id
),
months AS (
    SELECT date_trunc('month', first_ts AT TIME ZONE 'UTC') AS month,
           count(*)::BIGINT AS total_session,
           count(*) FILTER (WHERE has_view)::BIGINT AS v,
           count(*) FILTER (WHERE has_cart)::BIGINT AS c,
           count(*) FILTER (WHERE has_purchase)::BIGINT AS p
    FROM sessions
    WHERE first_ts > TIMESTAMPTZ '2022-10-01 00:00:00+00'
      AND first_ts < TIMESTAMPTZ '2023-10-01 00:00:00+00'
    GROUP BY 1
)
SELECT strftime(month, '%Y-%b') AS year_mmm,
       total_session,
       v AS sessions_view_product,
       c AS sessions_add_to_cart,
       p AS sessions_purchase,
       CASE WHEN v <> 0 THEN sign(c) * ((abs(c) * 20000 + v) // (2 * v)) / 10000.0 END::DOUBLE AS add_to_cart_rate,
       CASE WHEN v <> 0 THEN sign(v - c) * ((abs(v - c) * 20000 + v) // (2 * v)) / 10000.0 END::DOUBLE AS leave_product_page_rate,
       CASE WHEN c <> 0 THEN sign(p) * ((abs(p) * 20000 + c) // (2 * c)) / 10000.0 END::DOUBLE AS purchase_rate,
       CASE WHEN c <> 0 THEN sign(c - p) * ((abs(c - p) * 20000 + c) // (2 * c)) / 10000.0 END::DOUBLE AS cart_abandon_rate,
       CASE WHEN v <> 0 THEN sign(p) * ((abs(p) * 20000 + v) // (2 * v)) / 10000.0 END::DOUBLE AS conversion_rate
FROM months
ORDER BY month

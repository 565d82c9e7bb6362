-- Sessions per number of product views, first product view in the period.
WITH ev AS (SELECT DISTINCT * FROM web_events),
s AS (
    SELECT session_id, min(created_at) AS f, count(uri) AS pv
    FROM ev WHERE event_type = 'product' GROUP BY 1
)
SELECT pv::BIGINT AS product_views, count(*)::BIGINT AS sessions
FROM s WHERE f > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND f < TIMESTAMPTZ '2023-11-01 00:00:00+00'
GROUP BY 1 ORDER BY 1

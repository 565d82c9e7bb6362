-- Sessions per number of cart additions, first addition in the period.
WITH ev AS (SELECT DISTINCT * FROM web_events),
s AS (
    SELECT session_id, min(created_at) AS f, count(*) AS n
    FROM ev WHERE event_type = 'cart' GROUP BY 1
)
SELECT n::BIGINT AS items, count(*)::BIGINT AS session
FROM s WHERE f > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND f < TIMESTAMPTZ '2023-11-01 00:00:00+00'
GROUP BY 1 ORDER BY 1

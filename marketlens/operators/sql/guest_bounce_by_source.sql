-- Guest sessions begun in the period and their bounces per traffic source.
WITH ev AS (SELECT DISTINCT * FROM web_events),
g AS (
    SELECT session_id, traffic_source, min(created_at) AS f, max(sequence_number) AS m
    FROM ev WHERE user_id IS NULL
    GROUP BY 1, 2
),
a AS (
    SELECT traffic_source, count(*)::BIGINT AS t, count(*) FILTER (WHERE m = 1)::BIGINT AS b
    FROM g WHERE f > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND f < TIMESTAMPTZ '2023-10-01 00:00:00+00'
    GROUP BY 1
)
SELECT traffic_source, t AS total_session_count, b AS bounce_session_count, CASE WHEN (t) <> 0 THEN sign(b) * ((abs(b) * 20000 + (t)) // (2 * (t))) / 10000.0 END::DOUBLE AS bounce_session_rate
FROM a
ORDER BY t DESC, traffic_source

-- Bounce sessions and rate per visitor type over events inside the period.
WITH ev AS (SELECT DISTINCT * FROM web_events),
g AS (
    SELECT session_id, CASE WHEN user_id IS NULL THEN 'Guest' ELSE 'Member' END AS visitor_type,
           max(sequence_number) AS m
    FROM ev
    WHERE created_at > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
    GROUP BY 1, 2
),
a AS (
    SELECT visitor_type, count(*)::BIGINT AS t, count(*) FILTER (WHERE m = 1)::BIGINT AS b FROM g GROUP BY 1
)
SELECT visitor_type, t AS total_session_count, b AS bounce_session_count, CASE WHEN (t) <> 0 THEN sign(b) * ((abs(b) * 20000 + (t)) // (2 * (t))) / 10000.0 END::DOUBLE AS bounce_session_rate
FROM a

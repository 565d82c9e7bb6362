-- Guest and member session starts and their share of all starts.
WITH ev AS (SELECT DISTINCT * FROM web_events),
c AS (
    SELECT CASE WHEN user_id IS NULL THEN 'Guest' ELSE 'Member' END AS visitor_type, count(*)::BIGINT AS n
    FROM ev
    WHERE sequence_number = 1 AND created_at > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
    GROUP BY 1
),
t AS (SELECT sum(n)::BIGINT AS total FROM c)
SELECT visitor_type, n AS total_session_count, CASE WHEN (total) <> 0 THEN sign(n) * ((abs(n) * 20000 + (total)) // (2 * (total))) / 10000.0 END::DOUBLE AS percentage_of_total
FROM c, t

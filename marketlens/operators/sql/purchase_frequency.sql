-- Users per number of purchases in sessions begun in the period.
WITH ev AS (SELECT DISTINCT * FROM web_events),
s AS (SELECT session_id FROM ev GROUP BY 1 HAVING min(created_at) > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND min(created_at) < TIMESTAMPTZ '2023-11-01 00:00:00+00'),
u AS (
    SELECT user_id, count(*) AS n FROM ev
    WHERE event_type = 'purchase' AND session_id IN (SELECT session_id FROM s)
    GROUP BY 1
)
SELECT n::BIGINT AS total_purchase, count(user_id)::BIGINT AS number_of_user
FROM u GROUP BY 1 ORDER BY 1

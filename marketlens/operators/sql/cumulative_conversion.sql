-- Running cohort starts and purchases per source by month.
WITH ev AS (SELECT DISTINCT * FROM web_events),
starts AS (
    SELECT * FROM ev WHERE sequence_number = 1 AND created_at > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
),
sm AS (
    SELECT traffic_source, date_trunc('month', created_at AT TIME ZONE 'UTC') AS m, count(*) AS n
    FROM starts GROUP BY 1, 2
),
pm AS (
    SELECT traffic_source, date_trunc('month', created_at AT TIME ZONE 'UTC') AS m, count(*) AS n
    FROM ev
    WHERE event_type = 'purchase' AND session_id IN (SELECT session_id FROM starts)
    GROUP BY 1, 2
),
sr AS (SELECT traffic_source, m, sum(n) OVER (PARTITION BY traffic_source ORDER BY m)::BIGINT AS rs FROM sm),
pr AS (SELECT traffic_source, m, sum(n) OVER (PARTITION BY traffic_source ORDER BY m)::BIGINT AS rp FROM pm)
SELECT sr.traffic_source, (sr.m AT TIME ZONE 'UTC') AS event_month, rs AS running_session,
       rp AS running_purchase_session, CASE WHEN (rs) <> 0 THEN sign(rp) * ((abs(rp) * 20000 + (rs)) // (2 * (rs))) / 10000.0 END::DOUBLE AS rolling_conversion_rate
FROM sr LEFT JOIN pr ON sr.traffic_source = pr.traffic_source AND sr.m = pr.m

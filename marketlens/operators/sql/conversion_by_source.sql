-- Session starts and cohort purchase events per traffic source.
WITH ev AS (SELECT DISTINCT * FROM web_events),
starts AS (
    SELECT * FROM ev WHERE sequence_number = 1 AND created_at > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
),
tot AS (SELECT traffic_source, count(*)::BIGINT AS total_session FROM starts GROUP BY 1),
pur AS (
    SELECT traffic_source, count(*)::BIGINT AS p
    FROM ev
    WHERE event_type = 'purchase' AND session_id IN (SELECT session_id FROM starts)
    GROUP BY 1
)
SELECT tot.traffic_source, pur.p AS total_purchased_session, total_session,
       CASE WHEN (total_session) <> 0 THEN sign(pur.p) * ((abs(pur.p) * 20000 + (total_session)) // (2 * (total_session))) / 10000.0 END::DOUBLE AS conversion_rate
FROM tot LEFT JOIN pur USING (traffic_source)

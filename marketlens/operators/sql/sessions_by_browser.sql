-- Session starts in the period per browser.
WITH ev AS (SELECT DISTINCT * FROM web_events)
SELECT browser, count(*)::BIGINT AS total_session_count
FROM ev
WHERE sequence_number = 1 AND created_at > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
GROUP BY browser

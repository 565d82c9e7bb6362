-- Sign-ups per 7-day block from 1 January.
SELECT 'W' || lpad(CAST((dayofyear(registration_date) - 1) // 7 + 1 AS VARCHAR), 2, '0') || '- ' || CAST(year(registration_date) AS VARCHAR) AS registration_week,
       count(*)::BIGINT AS runner_registered
FROM runners GROUP BY 1 ORDER BY 1

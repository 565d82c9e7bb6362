-- Sign-ups per Monday-based week of the year.
SELECT CAST(CAST(strftime(registration_date, '%W') AS INTEGER) + 1 AS VARCHAR) || '-' || CAST(year(registration_date) AS VARCHAR) AS registration_week_year,
       count(*)::BIGINT AS registered_runners
FROM runners GROUP BY 1

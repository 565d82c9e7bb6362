-- Share of each first-purchase month's members who buy in every month since.
WITH bought AS (
    SELECT DISTINCT user_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS m
    FROM web_events WHERE event_type = 'purchase' AND user_id IS NOT NULL
),
firsts AS (SELECT user_id, min(m) AS cohort_month FROM bought GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS cohort_users FROM firsts GROUP BY 1),
grid AS (
    SELECT cohort_month, cohort_users, unnest(range(cohort_month, (SELECT max(m) FROM bought) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS m
    FROM cohorts
),
active AS (SELECT cohort_month, m, count(*) AS buyers FROM bought JOIN firsts USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, date_diff('month', cohort_month, m)::INTEGER AS months_since, cohort_users,
       coalesce(buyers, 0) AS buyers,
       ((coalesce(buyers, 0) * 20000 + cohort_users) // (2 * cohort_users) / 10000.0)::DOUBLE AS retention_rate
FROM grid LEFT JOIN active USING (cohort_month, m)

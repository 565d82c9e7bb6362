WITH own AS (
  SELECT DISTINCT ON (id) * FROM web_events WHERE user_id IS NOT NULL
), firsts AS (
  SELECT user_id, traffic_source AS first_source FROM own
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1
), pairs AS (
  SELECT first_source, traffic_source AS buying_source, count(*) AS purchases, count(DISTINCT user_id) AS buyers
  FROM own JOIN firsts USING (user_id) WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT *, round(purchases::DECIMAL(18, 6) / sum(purchases) OVER (PARTITION BY buying_source), 4)::DOUBLE AS share_of_purchases
FROM pairs

WITH cleaned AS (
  SELECT *, CASE WHEN lower(trim(cancellation)) IN ('', 'null') THEN NULL ELSE cancellation END AS cancelled,
    CASE WHEN lower(trim(pickup_time)) IN ('', 'null') THEN NULL ELSE trim(pickup_time) END AS pickup,
    CASE WHEN lower(trim(distance)) IN ('', 'null') THEN NULL ELSE trim(distance) END AS km,
    CASE WHEN lower(trim(duration)) IN ('', 'null') THEN NULL ELSE trim(duration) END AS minutes
  FROM runner_orders
), parsed AS (
  SELECT *, try_strptime(pickup, '%d/%m/%Y %H:%M:%S') AS picked_at,
    (pickup IS NOT NULL AND try_strptime(pickup, '%d/%m/%Y %H:%M:%S') IS NULL)
    OR (km IS NOT NULL AND NOT regexp_full_match(km, '[0-9]+(\.[0-9]+)?\s*(km)?'))
    OR (minutes IS NOT NULL AND NOT regexp_full_match(minutes, '[0-9]+\s*(minutes|minute|mins)?')) AS unreadable
  FROM cleaned
), line AS (
  SELECT *, list_filter(list_transform(string_split(concat_ws(',',
      CASE WHEN lower(trim(exclusions)) = 'null' THEN '' ELSE exclusions END,
      CASE WHEN lower(trim(extras)) = 'null' THEN '' ELSE extras END), ','), lambda x: trim(x)), lambda x: x <> '') AS changes
  FROM customer_orders
), ordered AS (
  SELECT order_id, min(try_strptime(order_time, '%d/%m/%Y %H:%M:%S')) AS ordered_at FROM customer_orders GROUP BY order_id
), rating AS (
  SELECT DISTINCT order_id FROM runner_ratings
)
SELECT 'unknown_pizza' AS check_name, count(*) AS checked, count(*) FILTER (pizza_id NOT IN (SELECT pizza_id FROM pizza_names)) AS failed FROM line
UNION ALL SELECT 'unknown_topping', count(*), count(*) FILTER (
  NOT list_has_all((SELECT list(topping_id::VARCHAR) FROM pizza_toppings), changes)) FROM line
UNION ALL SELECT 'not_dispatched', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM runner_orders)) FROM line
UNION ALL SELECT 'unreadable_delivery', count(*), count(*) FILTER (unreadable) FROM parsed
UNION ALL SELECT 'unknown_runner', count(*), count(*) FILTER (runner_id NOT IN (SELECT runner_id FROM runners)) FROM parsed
UNION ALL SELECT 'no_lines', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM ordered)) FROM parsed
UNION ALL SELECT 'early_pickup', count(*), count(*) FILTER (picked_at < ordered_at) FROM parsed LEFT JOIN ordered USING (order_id) WHERE NOT unreadable
UNION ALL SELECT 'rated_undelivered', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM cleaned WHERE cancelled IS NULL)) FROM rating

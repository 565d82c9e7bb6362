-- Not-cancelled lines per customer with and without changes.
WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN lower(regexp_replace(exclusions, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
           CASE WHEN lower(regexp_replace(extras, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE extras END AS extras,
           try_strptime(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS order_time
    FROM customer_orders
), d0 AS (
    SELECT order_id, runner_id,
           CASE WHEN lower(regexp_replace(pickup_time, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE pickup_time END AS p, CASE WHEN lower(regexp_replace(distance, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE distance END AS dt, CASE WHEN lower(regexp_replace(duration, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE duration END AS du,
           CASE WHEN lower(regexp_replace(cancellation, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE cancellation END AS ca
    FROM runner_orders
),
d1 AS (
    SELECT order_id, runner_id, p, dt, du,
           try_strptime(regexp_replace(p, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS pickup_time,
           TRY_CAST(regexp_replace(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '(?i)\s*km$', '') AS DOUBLE) AS distance,
           TRY_CAST(regexp_replace(regexp_replace(du, '^\s+|\s+$', '', 'g'), '(?i)\s*(minutes|minute|mins|min)$', '') AS INTEGER) AS duration,
           regexp_replace(ca, '^\s+|\s+$', '', 'g') AS cancellation
    FROM d0
),
deliveries AS (
    SELECT order_id, runner_id, pickup_time, distance, duration, cancellation FROM d1
    WHERE NOT ((p IS NOT NULL AND pickup_time IS NULL) OR (dt IS NOT NULL AND distance IS NULL)
               OR (du IS NOT NULL AND duration IS NULL))
), kept AS (SELECT * FROM lines WHERE order_id NOT IN (SELECT order_id FROM deliveries WHERE cancellation IS NOT NULL))
SELECT customer_id,
       count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL)::BIGINT AS at_least_1_change,
       count(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL)::BIGINT AS no_change
FROM kept GROUP BY 1

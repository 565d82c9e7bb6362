-- One performance row per courier.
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
), ratings AS (
    SELECT DISTINCT order_id, customer_id, runner_id, TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS INTEGER) AS rating, rating_time
    FROM runner_ratings
),
d AS (
    SELECT runner_id, count(*) AS assigned_orders,
           count(*) FILTER (WHERE cancellation IS NULL) AS delivered_orders,
           count(pickup_time) / count(*) AS success_ratio,
           round(avg(CASE WHEN pickup_time IS NOT NULL AND duration > 0 AND distance IS NOT NULL
                          THEN distance::DECIMAL(20,6) * 60 / duration::DECIMAL(20,6) END), 2) AS avg_speed_kmph
    FROM deliveries GROUP BY 1
),
lag AS (
    SELECT runner_id, avg((epoch(pickup_time) - epoch(order_time)) / 60.0) AS avg_pickup_minutes
    FROM lines JOIN deliveries USING (order_id) WHERE cancellation IS NULL GROUP BY 1
),
rt AS (
    SELECT r.runner_id, count(r.rating) AS rated_orders,
           round(avg(r.rating::DECIMAL(20,6)), 2) AS avg_rating
    FROM ratings r GROUP BY 1
),
ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM deliveries)
SELECT ids.runner_id, rn.registration_date,
       coalesce(d.assigned_orders, 0)::BIGINT AS assigned_orders,
       coalesce(d.delivered_orders, 0)::BIGINT AS delivered_orders,
       d.success_ratio::DOUBLE AS success_ratio,
       lag.avg_pickup_minutes::DOUBLE AS avg_pickup_minutes,
       d.avg_speed_kmph::DOUBLE AS avg_speed_kmph,
       coalesce(rt.rated_orders, 0)::BIGINT AS rated_orders,
       rt.avg_rating::DOUBLE AS avg_rating
FROM ids LEFT JOIN runners rn USING (runner_id) LEFT JOIN d USING (runner_id)
LEFT JOIN lag USING (runner_id) LEFT JOIN rt USING (runner_id)

-- Total quantity of each topping over delivered lines.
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
),
src AS (
    SELECT * FROM lines
    WHERE order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)
      AND pizza_id IN (SELECT pizza_id FROM pizza_names)
),
kx AS (
    SELECT l.*, r.toppings,
           list_distinct(list_filter(list_transform(string_split(r.toppings, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL)) AS rec,
           list_distinct(coalesce(list_filter(list_transform(string_split(l.exclusions, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL), [])) AS exc,
           list_distinct(coalesce(list_filter(list_transform(string_split(l.extras, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL), [])) AS ext
    FROM src l JOIN pizza_recipes r USING (pizza_id)
),
qt AS (
    SELECT kx.*, t.topping_id, t.topping_name,
           (CASE WHEN list_contains(rec, t.topping_id) AND NOT list_contains(exc, t.topping_id) THEN 1 ELSE 0 END
            + CASE WHEN list_contains(ext, t.topping_id) THEN 1 ELSE 0 END) AS q
    FROM kx JOIN pizza_toppings t ON list_contains(rec, t.topping_id) OR list_contains(ext, t.topping_id)
),
u AS (SELECT topping_id, sum(q) AS s FROM qt GROUP BY 1)
SELECT t.topping_id, t.topping_name, coalesce(u.s, 0)::BIGINT AS total_ingredients
FROM pizza_toppings t LEFT JOIN u USING (topping_id)
ORDER BY total_ingredients DESC, topping_id

-- The most commonly listed topping in exclusions, ties kept.
WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN lower(regexp_replace(exclusions, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
           CASE WHEN lower(regexp_replace(extras, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE extras END AS extras,
           try_strptime(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS order_time
    FROM customer_orders
),
e AS (SELECT order_id, pizza_id, unnest(list_filter(list_transform(string_split(exclusions, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL)) AS topping_id FROM lines WHERE exclusions IS NOT NULL),
g AS (
    SELECT t.topping_name, count(DISTINCT (order_id, pizza_id, t.topping_name)) AS d, count(*) AS n
    FROM e LEFT JOIN pizza_toppings t USING (topping_id) GROUP BY 1
)
SELECT topping_name AS excluded_topping, n::BIGINT AS number_of_pizzas FROM g WHERE d = (SELECT max(d) FROM g)

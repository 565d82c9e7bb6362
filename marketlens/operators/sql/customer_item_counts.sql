-- Lines per customer and pizza name, all lines.
WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN lower(regexp_replace(exclusions, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
           CASE WHEN lower(regexp_replace(extras, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE extras END AS extras,
           try_strptime(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS order_time
    FROM customer_orders
)
SELECT customer_id, n.pizza_name, count(n.pizza_name)::BIGINT AS total_orders
FROM lines LEFT JOIN pizza_names n USING (pizza_id) GROUP BY 1, 2
ORDER BY customer_id, total_orders DESC

-- The clean order-lines table with line numbers (identical lines are interchangeable).
WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN lower(regexp_replace(exclusions, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
           CASE WHEN lower(regexp_replace(extras, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE extras END AS extras,
           try_strptime(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS order_time
    FROM customer_orders
), numbered AS (
    SELECT order_id,
           row_number() OVER (PARTITION BY order_id ORDER BY pizza_id, exclusions NULLS FIRST, extras NULLS FIRST,
                              customer_id, order_time NULLS FIRST)::INTEGER AS line_no,
           customer_id, pizza_id, exclusions, extras, order_time
    FROM lines
)
SELECT * FROM numbered

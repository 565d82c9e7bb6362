-- Lines per hour of the order time.
WITH lines AS (
    SELECT order_id, customer_id, pizza_id,
           CASE WHEN lower(regexp_replace(exclusions, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
           CASE WHEN lower(regexp_replace(extras, '^\s+|\s+$', '', 'g')) IN ('', 'null') THEN NULL ELSE extras END AS extras,
           try_strptime(regexp_replace(order_time, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS order_time
    FROM customer_orders
)
SELECT hour(order_time)::INTEGER AS hour_of_the_day, count(*)::BIGINT AS pizza_ordered_count
FROM lines GROUP BY 1 ORDER BY 1

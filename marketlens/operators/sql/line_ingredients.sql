-- Per ordered pizza, its ingredient list with doubled toppings marked 2x.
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
),
kx AS (
    SELECT n.order_id, n.line_no, p.pizza_name,
           list_distinct(list_filter(list_transform(string_split(r.toppings, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL)) AS rec,
           list_distinct(coalesce(list_filter(list_transform(string_split(n.exclusions, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL), [])) AS exc,
           list_distinct(coalesce(list_filter(list_transform(string_split(n.extras, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL), [])) AS ext
    FROM numbered n JOIN pizza_names p USING (pizza_id) JOIN pizza_recipes r USING (pizza_id)
),
qt AS (
    SELECT kx.order_id, kx.line_no, kx.pizza_name, t.topping_name,
           (CASE WHEN list_contains(rec, t.topping_id) AND NOT list_contains(exc, t.topping_id) THEN 1 ELSE 0 END
            + CASE WHEN list_contains(ext, t.topping_id) THEN 1 ELSE 0 END) AS q
    FROM kx JOIN pizza_toppings t ON list_contains(rec, t.topping_id) OR list_contains(ext, t.topping_id)
)
SELECT order_id, line_no,
       pizza_name || ': ' || string_agg(CASE WHEN q = 2 THEN '2x' || topping_name ELSE topping_name END, ','
                                        ORDER BY CASE WHEN q = 2 THEN '2x' || topping_name ELSE topping_name END COLLATE "binary") AS all_ingredient
FROM qt WHERE q > 0
GROUP BY order_id, line_no, pizza_name

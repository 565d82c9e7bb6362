-- A readable label per ordered pizza.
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
), ex AS (
    SELECT n.order_id, n.line_no, n.pizza_id, p.pizza_name,
           list_distinct(coalesce(list_filter(list_transform(string_split(n.exclusions, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL), [])) AS e,
           list_distinct(coalesce(list_filter(list_transform(string_split(n.extras, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL), [])) AS x
    FROM numbered n JOIN pizza_names p USING (pizza_id)
),
names AS (
    SELECT ex.order_id, ex.line_no, ex.pizza_name,
           (SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_id) FROM pizza_toppings t WHERE list_contains(ex.e, t.topping_id)) AS en,
           (SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_id) FROM pizza_toppings t WHERE list_contains(ex.x, t.topping_id)) AS xn
    FROM ex
)
SELECT order_id, line_no,
       pizza_name || ' ' || CASE WHEN en IS NOT NULL THEN '- Exclude ' || en ELSE '' END
                         || CASE WHEN xn IS NOT NULL THEN ' - Extra ' || xn ELSE '' END AS pizza_name_exclusions_and_extras
FROM names

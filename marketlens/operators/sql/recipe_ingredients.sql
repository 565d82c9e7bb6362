-- Each recipe's topping names in id order.
WITH e AS (
    SELECT pizza_id, unnest(list_filter(list_transform(string_split(toppings, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)), lambda x: x IS NOT NULL)) AS topping_id FROM pizza_recipes
),
l AS (
    SELECT pizza_id, string_agg(topping_name, ', ' ORDER BY e.topping_id) AS topping
    FROM e JOIN pizza_toppings t USING (topping_id) GROUP BY 1
)
SELECT r.pizza_id, n.pizza_name, l.topping
FROM pizza_recipes r LEFT JOIN l USING (pizza_id) LEFT JOIN pizza_names n USING (pizza_id)
ORDER BY 1

-- The catalog listing after adding pizza 9 'Everything Feast' with every topping.
WITH names AS (
    SELECT pizza_id, pizza_name FROM pizza_names
    UNION ALL SELECT 9, 'Everything Feast' WHERE NOT EXISTS (SELECT 1 FROM pizza_names WHERE pizza_id = 9)
),
recipes AS (
    SELECT pizza_id, toppings FROM pizza_recipes
    UNION ALL
    SELECT 9, string_agg(CAST(topping_id AS VARCHAR), ', ' ORDER BY topping_id) FROM pizza_toppings
    HAVING NOT EXISTS (SELECT 1 FROM pizza_recipes WHERE pizza_id = 9)
)
SELECT pizza_id, pizza_name, toppings FROM names JOIN recipes USING (pizza_id)

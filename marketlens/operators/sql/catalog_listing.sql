-- Pizzas in both catalog tables with name and recipe text.
SELECT pizza_id, pizza_name, toppings FROM pizza_names JOIN pizza_recipes USING (pizza_id)

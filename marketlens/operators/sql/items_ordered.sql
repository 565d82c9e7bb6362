-- Number of pizzas ordered.
SELECT count(*)::BIGINT AS pizza_ordered_count FROM customer_orders

-- Number of distinct orders.
SELECT count(DISTINCT order_id)::BIGINT AS unique_order_count FROM customer_orders

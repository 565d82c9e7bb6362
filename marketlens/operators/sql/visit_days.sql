-- Distinct order dates per customer.
SELECT customer_id, count(DISTINCT order_date)::BIGINT AS visited_days FROM diner_sales GROUP BY 1

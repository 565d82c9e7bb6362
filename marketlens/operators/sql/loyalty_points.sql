-- Points per customer, bonus dish doubled.
WITH p AS (SELECT s.*, m.product_name, m.price FROM diner_sales s LEFT JOIN menu m USING (product_id))
SELECT customer_id, sum(price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END)::DECIMAL(38,2) AS total_points
FROM p GROUP BY 1

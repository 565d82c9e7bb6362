-- Total menu price of each customer's sales.
WITH p AS (SELECT s.*, m.product_name, m.price FROM diner_sales s LEFT JOIN menu m USING (product_id))
SELECT customer_id, sum(price)::DECIMAL(38,2) AS total_amount FROM p GROUP BY 1

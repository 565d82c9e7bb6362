-- The dish of each customer's earliest sale.
WITH f AS (SELECT customer_id, arg_min(product_id, (order_date, product_id)) AS product_id FROM diner_sales GROUP BY 1)
SELECT customer_id, m.product_name FROM f LEFT JOIN menu m USING (product_id)

-- The first dish each member bought after joining.
WITH ms AS (SELECT s.*, b.join_date FROM diner_sales s JOIN members b USING (customer_id)),
f AS (SELECT customer_id, arg_min(product_id, (order_date, product_id)) AS product_id FROM ms WHERE order_date > join_date GROUP BY 1)
SELECT customer_id, m.product_name FROM f LEFT JOIN menu m USING (product_id)

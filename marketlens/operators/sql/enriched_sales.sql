-- Every sale with join date, dish name and price.
SELECT s.customer_id, s.order_date, s.product_id, b.join_date, m.product_name, m.price
FROM diner_sales s LEFT JOIN members b USING (customer_id) LEFT JOIN menu m USING (product_id)

-- Each member's earliest day before joining and its dishes.
WITH ms AS (SELECT s.*, b.join_date FROM diner_sales s JOIN members b USING (customer_id)),
k AS (SELECT * FROM ms WHERE order_date < join_date),
d AS (SELECT customer_id, min(order_date) AS order_date FROM k GROUP BY 1)
SELECT k.customer_id, k.order_date,
       coalesce(list_sort(list(m.product_name) FILTER (WHERE m.product_name IS NOT NULL)), []) AS product_name
FROM k JOIN d USING (customer_id, order_date) LEFT JOIN menu m USING (product_id)
GROUP BY 1, 2

-- Items and amount before joining per member.
WITH ms AS (SELECT s.*, b.join_date FROM diner_sales s JOIN members b USING (customer_id))
SELECT customer_id, count(*)::BIGINT AS quantity, sum(m.price)::DECIMAL(38,2) AS amount
FROM ms LEFT JOIN menu m USING (product_id) WHERE order_date < join_date GROUP BY 1

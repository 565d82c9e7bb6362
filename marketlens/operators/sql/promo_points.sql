-- Members' points to the end of the join month, first week doubled.
WITH ms AS (SELECT s.*, b.join_date FROM diner_sales s JOIN members b USING (customer_id))
SELECT customer_id,
       sum(m.price * CASE WHEN product_id = 1 OR order_date BETWEEN join_date AND join_date + 6 THEN 20 ELSE 10 END)::DECIMAL(38,2) AS total_point
FROM ms LEFT JOIN menu m USING (product_id)
WHERE order_date <= last_day(join_date)
GROUP BY 1

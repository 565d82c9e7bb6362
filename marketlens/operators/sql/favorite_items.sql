-- Each customer's most bought product(s).
WITH c AS (SELECT customer_id, product_id, count(*) AS n FROM diner_sales GROUP BY 1, 2),
f AS (SELECT * FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.customer_id = c.customer_id))
SELECT customer_id, product_id, m.product_name FROM f LEFT JOIN menu m USING (product_id)

-- Each customer's top count and the sorted names reaching it.
WITH c AS (SELECT customer_id, product_id, count(*) AS n FROM diner_sales GROUP BY 1, 2),
f AS (SELECT * FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.customer_id = c.customer_id))
SELECT customer_id, max(n)::BIGINT AS ordered_times,
       list_sort(list_distinct(list(m.product_name) FILTER (WHERE m.product_name IS NOT NULL))) AS product_name
FROM f LEFT JOIN menu m USING (product_id) GROUP BY 1

-- The best-selling product.
WITH c AS (SELECT product_id, count(*) AS n FROM diner_sales GROUP BY 1 ORDER BY n DESC, product_id LIMIT 1)
SELECT c.product_id, m.product_name, c.n::BIGINT AS ordered_times FROM c LEFT JOIN menu m USING (product_id)

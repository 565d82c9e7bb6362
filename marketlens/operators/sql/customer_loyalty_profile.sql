-- One loyalty row per diner customer.
WITH p AS (
    SELECT s.*, m.product_name, m.price, b.join_date
    FROM diner_sales s LEFT JOIN menu m USING (product_id) LEFT JOIN members b USING (customer_id)
),
a AS (
    SELECT customer_id,
           sum(price)::DECIMAL(38,2) AS total_amount,
           count(DISTINCT order_date)::BIGINT AS visited_days,
           arg_min(product_id, (order_date, product_id)) AS first_product,
           sum(price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END)::DECIMAL(38,2) AS total_points,
           sum(CASE WHEN order_date <= last_day(join_date)
                    THEN price * CASE WHEN product_id = 1 OR order_date BETWEEN join_date AND join_date + 6 THEN 20 ELSE 10 END
               END)::DECIMAL(38,2) AS promo_points
    FROM p GROUP BY 1
),
c AS (SELECT customer_id, product_id, count(*) AS n FROM diner_sales GROUP BY 1, 2),
f AS (
    SELECT c.customer_id,
           list_sort(list_distinct(list(m.product_name) FILTER (WHERE m.product_name IS NOT NULL))) AS favorite_items
    FROM c LEFT JOIN menu m USING (product_id)
    WHERE n = (SELECT max(n) FROM c c2 WHERE c2.customer_id = c.customer_id)
    GROUP BY 1
),
ids AS (SELECT customer_id FROM diner_sales UNION SELECT customer_id FROM members)
SELECT ids.customer_id,
       b.customer_id IS NOT NULL AS is_member,
       b.join_date,
       a.total_amount,
       coalesce(a.visited_days, 0)::BIGINT AS visited_days,
       m.product_name AS first_item,
       coalesce(f.favorite_items, []) AS favorite_items,
       a.total_points,
       CASE WHEN b.customer_id IS NOT NULL THEN a.promo_points END AS promo_points
FROM ids
LEFT JOIN members b USING (customer_id)
LEFT JOIN a USING (customer_id)
LEFT JOIN menu m ON m.product_id = a.first_product
LEFT JOIN f USING (customer_id)

-- The loaded ratings table with a dense id in ascending order_id.
WITH ratings AS (
    SELECT DISTINCT order_id, customer_id, runner_id, TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS INTEGER) AS rating, rating_time
    FROM runner_ratings
)
SELECT row_number() OVER (ORDER BY order_id)::BIGINT AS id, order_id, customer_id, runner_id, rating, rating_time
FROM ratings
ORDER BY id

WITH views AS (
  SELECT DISTINCT session_id, split_part(uri, '?', 1) AS product
  FROM web_events WHERE event_type = 'product' AND uri IS NOT NULL
), pairs AS (
  SELECT a.product, b.product AS suggested_product, count(*) AS shared_sessions
  FROM views a JOIN views b ON a.session_id = b.session_id AND a.product <> b.product
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY shared_sessions DESC, suggested_product) AS suggestion_rank
  FROM pairs
)
SELECT product, suggestion_rank::INT AS suggestion_rank, suggested_product, shared_sessions
FROM ranked WHERE suggestion_rank <= 5

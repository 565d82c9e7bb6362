-- Members with an open cart: no purchase in its session or in any later one.
WITH ev AS (SELECT DISTINCT * FROM web_events),
owner AS (SELECT session_id, min(user_id) AS member FROM ev GROUP BY 1 HAVING min(user_id) IS NOT NULL),
own AS (SELECT member, ev.* FROM ev JOIN owner USING (session_id)),
carts AS (
    SELECT member, session_id, max(created_at) AS cart_at, count(*) AS cart_items
    FROM own WHERE event_type = 'cart' GROUP BY 1, 2
),
unsold AS (
    SELECT * FROM carts c
    WHERE NOT EXISTS (SELECT 1 FROM own p WHERE p.event_type = 'purchase' AND p.session_id = c.session_id)
      AND NOT EXISTS (SELECT 1 FROM own p WHERE p.event_type = 'purchase' AND p.member = c.member AND p.created_at > c.cart_at)
),
latest AS (SELECT * FROM unsold QUALIFY row_number() OVER (PARTITION BY member ORDER BY cart_at DESC, session_id) = 1)
SELECT member AS user_id, session_id, cart_at, cart_items,
       coalesce((SELECT list_sort(list(DISTINCT split_part(uri, '?', 1))) FROM ev
                 WHERE ev.session_id = latest.session_id AND event_type = 'product' AND uri IS NOT NULL), []) AS viewed_products
FROM latest

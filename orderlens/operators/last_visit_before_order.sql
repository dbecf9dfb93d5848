-- Each order's earlier visits ranked, the latest kept.
WITH o AS (
    SELECT s.order_id, c.customer_unique_id, CASE WHEN regexp_full_match(s.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS bought
    FROM (SELECT DISTINCT * FROM shop_orders) s LEFT JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id)
),
v AS (
    SELECT DISTINCT visit_id, customer_unique_id, pages_viewed, CASE WHEN regexp_full_match(visited_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(visited_at, '%Y-%m-%d %H:%M:%S') END AS visited_at FROM shop_visits
),
ranked AS (
    SELECT o.order_id, v.*, ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY v.visited_at DESC, v.visit_id DESC) AS place
    FROM o JOIN v ON v.customer_unique_id = o.customer_unique_id AND v.visited_at < o.bought
)
SELECT o.order_id, o.customer_unique_id, r.visit_id, r.visited_at, r.pages_viewed,
       CAST(date_diff('second', r.visited_at, o.bought) AS BIGINT) AS seconds_before
FROM o LEFT JOIN (SELECT * FROM ranked WHERE place = 1) r ON r.order_id = o.order_id

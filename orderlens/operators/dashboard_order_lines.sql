-- One row per line of a known order, with facts looked up by scalar joins.
WITH o AS (
    SELECT order_id, order_status, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS bought,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS arrived, CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated
    FROM (SELECT DISTINCT * FROM shop_orders)
),
r AS (
    SELECT order_id, SUM(review_score) AS total, COUNT(review_score) AS n
    FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id
)
SELECT i.order_id, i.order_item_id, o.order_status, CAST(o.bought AS DATE) AS purchase_date,
       c.customer_unique_id, c.customer_state, i.product_id,
       COALESCE(t.product_category_name_english, p.product_category_name) AS category_english,
       i.seller_id, s.seller_state,
       CAST(i.price AS DECIMAL(18,2)) AS price, CAST(i.freight_value AS DECIMAL(18,2)) AS freight_value,
       CAST(CAST(o.arrived AS DATE) - CAST(o.estimated AS DATE) AS INT) AS delay_days,
       CASE WHEN r.n > 0 THEN CAST(((200 * CAST(r.total AS HUGEINT) + r.n) // (2 * r.n)) AS DECIMAL(18,2)) / 100 END::DECIMAL(18,2) AS avg_review_score
FROM (SELECT DISTINCT * FROM order_items) i
JOIN o ON o.order_id = i.order_id
LEFT JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN r ON r.order_id = i.order_id

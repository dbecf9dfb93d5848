-- One row: orders, delivered orders, first and last valid purchase.
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered_orders,
       MIN(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS first_purchase, MAX(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS last_purchase
FROM (SELECT DISTINCT * FROM shop_orders)

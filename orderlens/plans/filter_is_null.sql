-- Orders lacking a valid delivery time, with their status.
SELECT order_id, order_status FROM (SELECT DISTINCT * FROM shop_orders) WHERE (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) IS NULL

-- Each order's purchase month as yyyy-MM text.
SELECT order_id, strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS order_month FROM (SELECT DISTINCT * FROM shop_orders)

-- Distinct products sold per purchase month.
SELECT strftime(CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS order_month, CAST(COUNT(DISTINCT i.product_id) AS BIGINT) AS products
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON o.order_id = i.order_id GROUP BY 1

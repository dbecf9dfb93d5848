-- Orders per purchase month.
SELECT strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS order_month, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1

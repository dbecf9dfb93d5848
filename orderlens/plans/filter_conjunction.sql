-- Delivered orders whose purchase, carrier and delivery times are all valid.
SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_status = 'delivered' AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL
  AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL

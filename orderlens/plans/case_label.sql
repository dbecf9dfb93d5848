-- Delivered orders labelled late or on time by their calendar-day delay.
SELECT order_id,
       CASE WHEN date_diff('day', CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE), CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)) > 0
            THEN ' Experienced Late Delivery' ELSE 'All Deliveries On-Time / Early' END AS logistics_experience
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_status = 'delivered' AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL

-- Order timestamp texts that are present but not valid 'yyyy-MM-dd HH:mm:ss'.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS (
    SELECT order_id, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS raw_value FROM o
    UNION ALL SELECT order_id, 'order_approved_at', order_approved_at FROM o
    UNION ALL SELECT order_id, 'order_delivered_carrier_date', order_delivered_carrier_date FROM o
    UNION ALL SELECT order_id, 'order_delivered_customer_date', order_delivered_customer_date FROM o
    UNION ALL SELECT order_id, 'order_estimated_delivery_date', order_estimated_delivery_date FROM o
)
SELECT order_id, column_name, raw_value
FROM v
WHERE raw_value IS NOT NULL
  AND (CASE WHEN regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') END) IS NULL

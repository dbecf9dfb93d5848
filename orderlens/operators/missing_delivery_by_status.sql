-- Statuses of raw order rows lacking a delivery date (null or a null token).
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS count
FROM shop_orders
WHERE (order_delivered_customer_date IS NULL
       OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'))
  AND order_status IS NOT NULL
  AND order_status NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
GROUP BY order_status
ORDER BY count DESC, order_status

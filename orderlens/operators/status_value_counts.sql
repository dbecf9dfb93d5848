-- Frequency of each non-null status over every raw order row.
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS count
FROM shop_orders
WHERE order_status IS NOT NULL
GROUP BY order_status
ORDER BY count DESC, order_status

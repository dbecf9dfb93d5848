-- Per column of the raw orders: position, name, type, present count and row
-- total; a text value is missing when null or one of the null tokens.
WITH t AS (SELECT * FROM shop_orders),
tok AS (SELECT ['', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'] AS v),
c AS (
    SELECT COUNT(*) AS n,
           COUNT(*) FILTER (WHERE order_id IS NOT NULL AND NOT list_contains((SELECT v FROM tok), order_id)) AS c1,
           COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND NOT list_contains((SELECT v FROM tok), customer_id)) AS c2,
           COUNT(*) FILTER (WHERE order_status IS NOT NULL AND NOT list_contains((SELECT v FROM tok), order_status)) AS c3,
           COUNT(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND NOT list_contains((SELECT v FROM tok), order_purchase_timestamp)) AS c4,
           COUNT(*) FILTER (WHERE order_approved_at IS NOT NULL AND NOT list_contains((SELECT v FROM tok), order_approved_at)) AS c5,
           COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND NOT list_contains((SELECT v FROM tok), order_delivered_carrier_date)) AS c6,
           COUNT(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND NOT list_contains((SELECT v FROM tok), order_delivered_customer_date)) AS c7,
           COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND NOT list_contains((SELECT v FROM tok), order_estimated_delivery_date)) AS c8
    FROM t
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       CAST(non_null_count AS BIGINT) AS non_null_count, CAST(n AS BIGINT) AS row_count
FROM (
    SELECT 1 AS position, 'order_id' AS column_name, 'string' AS data_type, c1 AS non_null_count, n FROM c
    UNION ALL SELECT 2, 'customer_id', 'string', c2, n FROM c
    UNION ALL SELECT 3, 'order_status', 'string', c3, n FROM c
    UNION ALL SELECT 4, 'order_purchase_timestamp', 'string', c4, n FROM c
    UNION ALL SELECT 5, 'order_approved_at', 'string', c5, n FROM c
    UNION ALL SELECT 6, 'order_delivered_carrier_date', 'string', c6, n FROM c
    UNION ALL SELECT 7, 'order_delivered_customer_date', 'string', c7, n FROM c
    UNION ALL SELECT 8, 'order_estimated_delivery_date', 'string', c8, n FROM c
)
ORDER BY position

-- Latest extract of each order and line against the loaded row, one branch per column.
WITH o AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END DESC) AS place
        FROM order_changes WHERE CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
    WHERE place = 1
),
l AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, order_item_id ORDER BY CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END DESC) AS place
        FROM order_item_changes WHERE CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
    WHERE place = 1
),
so AS (SELECT DISTINCT * FROM shop_orders),
si AS (SELECT DISTINCT * FROM order_items),
pairs AS (
    SELECT 'shop_orders' AS table_name, n.order_id, CAST(NULL AS INT) AS order_item_id, 'customer_id' AS column_name, b.customer_id AS loaded_value, n.customer_id AS newer_value FROM o n JOIN so b USING (order_id)
    UNION ALL
    SELECT 'shop_orders' AS table_name, n.order_id, CAST(NULL AS INT) AS order_item_id, 'order_status' AS column_name, b.order_status AS loaded_value, n.order_status AS newer_value FROM o n JOIN so b USING (order_id)
    UNION ALL
    SELECT 'shop_orders' AS table_name, n.order_id, CAST(NULL AS INT) AS order_item_id, 'order_purchase_timestamp' AS column_name, b.order_purchase_timestamp AS loaded_value, n.order_purchase_timestamp AS newer_value FROM o n JOIN so b USING (order_id)
    UNION ALL
    SELECT 'shop_orders' AS table_name, n.order_id, CAST(NULL AS INT) AS order_item_id, 'order_approved_at' AS column_name, b.order_approved_at AS loaded_value, n.order_approved_at AS newer_value FROM o n JOIN so b USING (order_id)
    UNION ALL
    SELECT 'shop_orders' AS table_name, n.order_id, CAST(NULL AS INT) AS order_item_id, 'order_delivered_carrier_date' AS column_name, b.order_delivered_carrier_date AS loaded_value, n.order_delivered_carrier_date AS newer_value FROM o n JOIN so b USING (order_id)
    UNION ALL
    SELECT 'shop_orders' AS table_name, n.order_id, CAST(NULL AS INT) AS order_item_id, 'order_delivered_customer_date' AS column_name, b.order_delivered_customer_date AS loaded_value, n.order_delivered_customer_date AS newer_value FROM o n JOIN so b USING (order_id)
    UNION ALL
    SELECT 'shop_orders' AS table_name, n.order_id, CAST(NULL AS INT) AS order_item_id, 'order_estimated_delivery_date' AS column_name, b.order_estimated_delivery_date AS loaded_value, n.order_estimated_delivery_date AS newer_value FROM o n JOIN so b USING (order_id)
    UNION ALL
    SELECT 'order_items', n.order_id, n.order_item_id, 'product_id', b.product_id, n.product_id FROM l n JOIN si b USING (order_id, order_item_id)
    UNION ALL
    SELECT 'order_items', n.order_id, n.order_item_id, 'seller_id', b.seller_id, n.seller_id FROM l n JOIN si b USING (order_id, order_item_id)
    UNION ALL
    SELECT 'order_items', n.order_id, n.order_item_id, 'shipping_limit_date', b.shipping_limit_date, n.shipping_limit_date FROM l n JOIN si b USING (order_id, order_item_id)
    UNION ALL
    SELECT 'order_items', n.order_id, n.order_item_id, 'price', CAST(CAST(b.price AS DECIMAL(18,2)) AS VARCHAR), CAST(CAST(n.price AS DECIMAL(18,2)) AS VARCHAR) FROM l n JOIN si b USING (order_id, order_item_id)
    UNION ALL
    SELECT 'order_items', n.order_id, n.order_item_id, 'freight_value', CAST(CAST(b.freight_value AS DECIMAL(18,2)) AS VARCHAR), CAST(CAST(n.freight_value AS DECIMAL(18,2)) AS VARCHAR) FROM l n JOIN si b USING (order_id, order_item_id)
)
SELECT * FROM pairs WHERE loaded_value IS DISTINCT FROM newer_value
UNION ALL
SELECT 'shop_orders', order_id, NULL, NULL, NULL, NULL FROM o WHERE order_id NOT IN (SELECT order_id FROM so)
UNION ALL
SELECT 'order_items', order_id, order_item_id, NULL, NULL, NULL FROM l ANTI JOIN si USING (order_id, order_item_id)

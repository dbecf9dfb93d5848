-- Distinct rows of each table laid out by its join key.
SELECT 'shop_orders' AS table_name, 'order_id' AS layout_key, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS rows
UNION ALL SELECT 'order_items', 'order_id', CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT)
UNION ALL SELECT 'order_reviews', 'order_id', CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS BIGINT)
UNION ALL SELECT 'products', 'product_id', CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT)
UNION ALL SELECT 'sellers', 'seller_id', CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT)

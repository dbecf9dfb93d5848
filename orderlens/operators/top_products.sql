-- The 20 products with the most revenue from delivered orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
agg AS (
    SELECT i.product_id, COUNT(*) AS units, COUNT(DISTINCT i.order_id) AS orders,
           CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM o JOIN i ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY i.product_id
)
SELECT agg.product_id, p.product_category_name AS product_category,
       CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders, revenue
FROM agg LEFT JOIN p ON agg.product_id = p.product_id
ORDER BY revenue DESC NULLS LAST, agg.product_id
LIMIT 20

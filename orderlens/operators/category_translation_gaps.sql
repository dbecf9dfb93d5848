-- Categories used by products that have no English translation.
WITH p AS (SELECT DISTINCT * FROM products WHERE product_category_name IS NOT NULL),
g AS (
    SELECT * FROM p
    WHERE NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
),
l AS (SELECT product_id, COUNT(*) AS lines FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id)
SELECT g.product_category_name, CAST(COUNT(DISTINCT g.product_id) AS BIGINT) AS products,
       CAST(COALESCE(SUM(l.lines), 0) AS BIGINT) AS order_lines
FROM g LEFT JOIN l ON g.product_id = l.product_id
GROUP BY g.product_category_name
ORDER BY g.product_category_name

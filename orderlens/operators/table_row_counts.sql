-- Raw and distinct rows and first-column key counts of the eight tables.
WITH
a AS (SELECT 'shop_orders' AS t, (SELECT COUNT(*) FROM shop_orders) AS raw_rows, COUNT(*) AS distinct_rows,
             COUNT(DISTINCT order_id) AS k,
             (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)) AS r
      FROM (SELECT DISTINCT * FROM shop_orders)),
b AS (SELECT 'customers', (SELECT COUNT(*) FROM customers), COUNT(*), COUNT(DISTINCT customer_id),
             (SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1))
      FROM (SELECT DISTINCT * FROM customers)),
c AS (SELECT 'order_items', (SELECT COUNT(*) FROM order_items), COUNT(*), COUNT(DISTINCT order_id),
             (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1))
      FROM (SELECT DISTINCT * FROM order_items)),
d AS (SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments), COUNT(*), COUNT(DISTINCT order_id),
             (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1))
      FROM (SELECT DISTINCT * FROM order_payments)),
e AS (SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews), COUNT(*), COUNT(DISTINCT review_id),
             (SELECT COUNT(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1))
      FROM (SELECT DISTINCT * FROM order_reviews)),
f AS (SELECT 'products', (SELECT COUNT(*) FROM products), COUNT(*), COUNT(DISTINCT product_id),
             (SELECT COUNT(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1))
      FROM (SELECT DISTINCT * FROM products)),
g AS (SELECT 'sellers', (SELECT COUNT(*) FROM sellers), COUNT(*), COUNT(DISTINCT seller_id),
             (SELECT COUNT(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers) WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING COUNT(*) > 1))
      FROM (SELECT DISTINCT * FROM sellers)),
h AS (SELECT 'category_translation', (SELECT COUNT(*) FROM category_translation), COUNT(*), COUNT(DISTINCT product_category_name),
             (SELECT COUNT(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM category_translation) WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING COUNT(*) > 1))
      FROM (SELECT DISTINCT * FROM category_translation))
SELECT t AS table_name, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(k AS BIGINT) AS distinct_first_key, CAST(r AS BIGINT) AS repeated_first_key
FROM (SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c UNION ALL SELECT * FROM d
      UNION ALL SELECT * FROM e UNION ALL SELECT * FROM f UNION ALL SELECT * FROM g UNION ALL SELECT * FROM h)

-- Distinct order lines with at least one problem, and the sorted problems.
WITH i AS (SELECT DISTINCT * FROM order_items),
f AS (
    SELECT i.*,
           COUNT(*) OVER (PARTITION BY order_id, order_item_id) AS copies,
           EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) AS known_order,
           EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) AS known_product
    FROM i
),
r AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
           list_filter([
               CASE WHEN copies > 1 THEN 'conflicting_line' END,
               CASE WHEN freight_value IS NULL THEN 'missing_freight' END,
               CASE WHEN price IS NULL THEN 'missing_price' END,
               CASE WHEN price < 0 OR freight_value < 0 THEN 'negative_value' END,
               CASE WHEN NOT known_order THEN 'unknown_order' END,
               CASE WHEN NOT known_product THEN 'unknown_product' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM f
)
SELECT * FROM r WHERE len(reasons) > 0

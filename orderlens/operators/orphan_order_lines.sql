-- Distinct order lines whose order or product is unknown.
WITH i AS (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items)
SELECT i.order_id, i.order_item_id, i.product_id,
       NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) AS missing_order,
       NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) AS missing_product
FROM i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)

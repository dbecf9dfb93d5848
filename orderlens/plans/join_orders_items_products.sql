-- Each order line with its product's category.
SELECT i.order_id, i.order_item_id, p.product_category_name
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id

-- Each order line with its order's person.
SELECT i.order_id, i.order_item_id, c.customer_unique_id, CAST(i.price AS DECIMAL(18,2)) AS price
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT * FROM order_items) i ON o.order_id = i.order_id

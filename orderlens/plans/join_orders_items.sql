-- Each order line with its order.
SELECT i.order_id, i.order_item_id, o.order_status, CAST(i.price AS DECIMAL(18,2)) AS price
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON o.order_id = i.order_id

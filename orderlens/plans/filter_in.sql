-- Delivered or shipped orders.
SELECT order_id, order_status FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_status IN ('delivered', 'shipped')

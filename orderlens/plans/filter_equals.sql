-- Delivered orders.
SELECT order_id, customer_id, order_status FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_status = 'delivered'

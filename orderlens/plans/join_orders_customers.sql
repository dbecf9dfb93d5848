-- Each order with the person and state behind it.
SELECT o.order_id, c.customer_unique_id, c.customer_state
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id

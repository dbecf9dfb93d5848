-- Distinct lines per order.
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS lines FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id

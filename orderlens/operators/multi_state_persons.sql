-- Persons whose customer records carry two or more distinct states.
WITH c AS (SELECT DISTINCT * FROM customers WHERE customer_unique_id IS NOT NULL),
o AS (SELECT DISTINCT * FROM shop_orders),
s AS (
    SELECT customer_unique_id, list_sort(list(DISTINCT customer_state)) AS states,
           COUNT(DISTINCT customer_id) AS records
    FROM c GROUP BY customer_unique_id HAVING COUNT(DISTINCT customer_state) >= 2
),
k AS (
    SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS orders
    FROM c JOIN o ON c.customer_id = o.customer_id GROUP BY c.customer_unique_id
)
SELECT s.customer_unique_id, s.states, CAST(s.records AS BIGINT) AS records, CAST(COALESCE(k.orders, 0) AS BIGINT) AS orders
FROM s LEFT JOIN k ON s.customer_unique_id = k.customer_unique_id
ORDER BY s.customer_unique_id

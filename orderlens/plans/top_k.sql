-- The 15 sellers with the largest price sum.
SELECT seller_id, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS price_sum
FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id
ORDER BY price_sum DESC NULLS LAST, seller_id
LIMIT 15

-- Sum of line prices per seller.
SELECT seller_id, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS price_sum
FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id

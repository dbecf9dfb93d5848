-- Smallest and largest line price per seller.
SELECT seller_id, MIN(CAST(price AS DECIMAL(18,2))) AS min_price, MAX(CAST(price AS DECIMAL(18,2))) AS max_price
FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id

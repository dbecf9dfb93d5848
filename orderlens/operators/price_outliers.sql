-- Lines priced above 3x or below 1/3 of their product's lower median price,
-- for products with at least 5 priced lines.
WITH i AS (
    SELECT order_id, order_item_id, product_id, CAST(price AS DECIMAL(18,2)) AS price
    FROM (SELECT DISTINCT * FROM order_items) WHERE price IS NOT NULL
),
k AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY price) AS rn,
           COUNT(*) OVER (PARTITION BY product_id) AS n
    FROM i
),
m AS (SELECT product_id, price AS median_price FROM k WHERE n >= 5 AND rn = (n + 1) // 2),
j AS (
    SELECT i.*, m.median_price, CAST(i.price * 100 AS HUGEINT) * 10000 AS nr, CAST(NULLIF(m.median_price * 100, 0) AS HUGEINT) AS dr
    FROM i JOIN m ON i.product_id = m.product_id
    WHERE i.price > 3 * m.median_price OR i.price * 3 < m.median_price
)
SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, price, median_price,
       CAST(CAST(sign(nr) * sign(dr) * ((2 * abs(nr) + abs(dr)) // (2 * abs(dr))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS ratio
FROM j
ORDER BY product_id, order_id, order_item_id

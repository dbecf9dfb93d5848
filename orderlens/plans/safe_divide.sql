-- Freight over price per line to 4 places; null where the price is zero or missing.
WITH l AS (
    SELECT order_id, order_item_id, CAST(CAST(freight_value AS DECIMAL(18,2)) * 100 AS HUGEINT) * 10000 AS n,
           CAST(NULLIF(CAST(price AS DECIMAL(18,2)) * 100, 0) AS HUGEINT) AS d
    FROM (SELECT DISTINCT * FROM order_items)
)
SELECT order_id, order_item_id,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS freight_per_price
FROM l

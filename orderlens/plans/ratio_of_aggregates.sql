-- Freight as a percentage of price per seller, from the two sums.
WITH g AS (
    SELECT seller_id, CAST(SUM(CAST(freight_value AS DECIMAL(18,2))) * 100 AS HUGEINT) * 10000 AS n,
           CAST(NULLIF(SUM(CAST(price AS DECIMAL(18,2))) * 100, 0) AS HUGEINT) AS d
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id
)
SELECT seller_id, CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS freight_pct FROM g

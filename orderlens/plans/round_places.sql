-- Mean line price per seller to two places and mean freight to one.
WITH g AS (
    SELECT seller_id, CAST(SUM(CAST(price AS DECIMAL(18,2))) * 100 AS HUGEINT) AS np, CAST(NULLIF(COUNT(price), 0) AS HUGEINT) AS dp,
           CAST(SUM(CAST(freight_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS nf, CAST(NULLIF(COUNT(freight_value), 0) AS HUGEINT) * 10 AS df
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id
)
SELECT seller_id,
       CAST(CAST(sign(np) * ((2 * abs(np) + dp) // (2 * dp)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       CAST(CAST(sign(nf) * ((2 * abs(nf) + df) // (2 * df)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS avg_freight
FROM g

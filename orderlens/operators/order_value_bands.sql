-- Delivered orders with lines, banded by the sum of their line prices.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
v AS (
    SELECT o.order_id, SUM(CAST(i.price AS DECIMAL(18,2))) AS v
    FROM o JOIN i ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY o.order_id
    HAVING SUM(CAST(i.price AS DECIMAL(18,2))) IS NOT NULL
),
b AS (
    SELECT CASE WHEN v >= 1000 THEN '1000+' WHEN v >= 500 THEN '500-1000' WHEN v >= 200 THEN '200-500'
                WHEN v >= 100 THEN '100-200' WHEN v >= 50 THEN '50-100' ELSE '0-50' END AS value_band,
           COUNT(*) AS orders, SUM(v) AS revenue,
           CAST(SUM(v) * 100 AS HUGEINT) AS n, CAST(COUNT(*) AS HUGEINT) AS d
    FROM v GROUP BY 1
)
SELECT value_band, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value
FROM b

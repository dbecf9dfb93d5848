-- Each status's share of distinct orders as text with two decimals and '%'.
WITH g AS (SELECT order_status, COUNT(*) AS k FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_status),
w AS (SELECT order_status, CAST(k AS HUGEINT) * 10000 AS n, CAST(SUM(k) OVER () AS HUGEINT) AS d FROM g)
SELECT order_status, CAST(CAST(CAST((2 * n + d) // (2 * d) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) || '%' AS share_text FROM w

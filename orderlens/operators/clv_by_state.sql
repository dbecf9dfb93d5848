-- Customer lifetime value per state over the distinct rows of orders,
-- customers and order lines. Means are rounded half away from zero in
-- integer arithmetic: round(n / d) = sign * ((2|n| + |d|) div 2|d|).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
spend AS (
    SELECT c.customer_unique_id, c.customer_state,
           SUM(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) AS s
    FROM o
    JOIN c ON o.customer_id = c.customer_id
    JOIN i ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY c.customer_unique_id, c.customer_state
),
agg AS (
    SELECT customer_state AS state,
           COUNT(DISTINCT customer_unique_id) AS total_customers,
           SUM(s) AS total_clv,
           CAST(SUM(s) * 100 AS HUGEINT) AS n,
           CAST(NULLIF(COUNT(s), 0) AS HUGEINT) AS d,
           MAX(s) AS max_clv,
           MIN(s) AS min_clv
    FROM spend
    GROUP BY customer_state
)
SELECT state,
       CAST(total_customers AS BIGINT) AS total_customers,
       CAST(total_clv AS DECIMAL(18,2)) AS total_clv,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_clv,
       CAST(max_clv AS DECIMAL(18,2)) AS max_clv,
       CAST(min_clv AS DECIMAL(18,2)) AS min_clv
FROM agg
ORDER BY avg_clv DESC NULLS LAST, state ASC NULLS FIRST

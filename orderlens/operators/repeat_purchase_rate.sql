-- Shares of repeat and one-time buyers among persons with delivered orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
per_person AS (
    SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS k
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY c.customer_unique_id
),
agg AS (
    SELECT COUNT(*) AS persons,
           SUM(CASE WHEN k > 1 THEN 1 ELSE 0 END) AS repeat_persons,
           CAST(SUM(CASE WHEN k > 1 THEN 1 ELSE 0 END) AS HUGEINT) * 10000 AS nr,
           CAST(SUM(CASE WHEN k = 1 THEN 1 ELSE 0 END) AS HUGEINT) * 10000 AS n1,
           CAST(NULLIF(COUNT(*), 0) AS HUGEINT) AS d
    FROM per_person
)
SELECT CAST(persons AS BIGINT) AS total_unique_buyers,
       CAST(repeat_persons AS BIGINT) AS repeat_customers_volume,
       CAST(CAST(sign(nr) * sign(d) * ((2 * abs(nr) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS repeat_buyer_rate_pct,
       CAST(CAST(sign(n1) * sign(d) * ((2 * abs(n1) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS one_time_buyer_rate_pct
FROM agg

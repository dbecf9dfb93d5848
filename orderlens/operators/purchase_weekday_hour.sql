-- Orders by ISO weekday (1 = Monday) and hour of purchase, with their share.
WITH o AS (
    SELECT DISTINCT order_id,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
g AS (
    SELECT isodow(ts) AS weekday, hour(ts) AS hour, COUNT(DISTINCT order_id) AS orders
    FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
),
w AS (SELECT *, CAST(orders AS HUGEINT) * 10000 AS n, CAST(SUM(orders) OVER () AS HUGEINT) AS d FROM g)
SELECT CAST(weekday AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hour, CAST(orders AS BIGINT) AS orders,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS share_pct
FROM w
ORDER BY weekday, hour

-- Orders per purchase month and status with the status's share of the month.
WITH o AS (
    SELECT order_id, order_status,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS order_month,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered
    FROM (SELECT DISTINCT * FROM shop_orders)
),
g AS (
    SELECT order_month, order_status, COUNT(DISTINCT order_id) AS orders,
           COUNT(DISTINCT CASE WHEN delivered IS NOT NULL THEN order_id END) AS with_delivery_date
    FROM o GROUP BY order_month, order_status
),
w AS (
    SELECT *, CAST(orders AS HUGEINT) * 10000 AS n, CAST(SUM(orders) OVER (PARTITION BY order_month) AS HUGEINT) AS d FROM g
)
SELECT order_month, order_status, CAST(orders AS BIGINT) AS orders,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS status_share_pct,
       CAST(with_delivery_date AS BIGINT) AS with_delivery_date
FROM w
ORDER BY order_month ASC NULLS FIRST, order_status ASC NULLS FIRST

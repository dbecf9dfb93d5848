-- Late share and mean calendar-day delay of delivered orders per purchase month.
WITH o AS (
    SELECT order_id, order_status,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS order_month,
           CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dlv,
           CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS est
    FROM (SELECT DISTINCT * FROM shop_orders)
),
d AS (SELECT order_id, order_month, date_diff('day', est, dlv) AS delay FROM o WHERE order_status = 'delivered' AND dlv IS NOT NULL),
g AS (
    SELECT order_month, COUNT(DISTINCT order_id) AS delivered_orders,
           COUNT(DISTINCT CASE WHEN delay > 0 THEN order_id END) AS late_orders,
           CAST(SUM(delay) AS HUGEINT) * 10 AS nd, CAST(NULLIF(COUNT(delay), 0) AS HUGEINT) AS dd
    FROM d GROUP BY order_month
)
SELECT order_month, CAST(delivered_orders AS BIGINT) AS delivered_orders, CAST(late_orders AS BIGINT) AS late_orders,
       CAST(CAST((2 * CAST(late_orders AS HUGEINT) * 10000 + delivered_orders) // (2 * delivered_orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS late_rate_pct,
       CAST(CAST(sign(nd) * ((2 * abs(nd) + dd) // (2 * dd)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS avg_delay_days
FROM g
ORDER BY order_month ASC NULLS FIRST

-- Late share and freight burden per (seller state, customer state) route.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dlv,
           CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS est
    FROM (SELECT DISTINCT * FROM shop_orders)
),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT DISTINCT * FROM sellers),
g AS (
    SELECT s.seller_state, c.customer_state, COUNT(DISTINCT o.order_id) AS orders,
           COUNT(DISTINCT CASE WHEN date_diff('day', o.est, o.dlv) > 0 THEN o.order_id END) AS late_orders,
           CAST(SUM(CAST(i.freight_value AS DECIMAL(18,2))) * 100 AS HUGEINT) * 10000 AS nf,
           CAST(NULLIF(SUM(CAST(i.price AS DECIMAL(18,2))) * 100, 0) AS HUGEINT) AS dp
    FROM o
    JOIN c ON o.customer_id = c.customer_id
    JOIN i ON o.order_id = i.order_id
    JOIN s ON i.seller_id = s.seller_id
    WHERE o.order_status = 'delivered' AND o.dlv IS NOT NULL
    GROUP BY s.seller_state, c.customer_state
)
SELECT seller_state, customer_state, CAST(orders AS BIGINT) AS orders, CAST(late_orders AS BIGINT) AS late_orders,
       CAST(CAST((2 * CAST(late_orders AS HUGEINT) * 10000 + orders) // (2 * orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS late_rate_pct,
       CAST(CAST(sign(nf) * sign(dp) * ((2 * abs(nf) + abs(dp)) // (2 * abs(dp))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS freight_ratio_pct
FROM g

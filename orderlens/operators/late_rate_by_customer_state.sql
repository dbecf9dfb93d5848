-- Late share and mean purchase-to-delivery calendar days per customer state.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS pur,
           CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dlv,
           CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS est
    FROM (SELECT DISTINCT * FROM shop_orders)
),
c AS (SELECT DISTINCT * FROM customers),
g AS (
    SELECT c.customer_state, COUNT(DISTINCT o.order_id) AS k,
           COUNT(DISTINCT CASE WHEN date_diff('day', o.est, o.dlv) > 0 THEN o.order_id END) AS late,
           CAST(SUM(date_diff('day', o.pur, o.dlv)) AS HUGEINT) * 10 AS nd,
           CAST(NULLIF(COUNT(date_diff('day', o.pur, o.dlv)), 0) AS HUGEINT) AS dd
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.dlv IS NOT NULL
    GROUP BY c.customer_state
)
SELECT customer_state, CAST(k AS BIGINT) AS delivered_orders,
       CAST(CAST((2 * CAST(late AS HUGEINT) * 10000 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS late_rate_pct,
       CAST(CAST(sign(nd) * ((2 * abs(nd) + dd) // (2 * dd)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS avg_delivery_days
FROM g
ORDER BY late_rate_pct DESC NULLS LAST, customer_state

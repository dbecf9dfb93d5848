-- Repeat and one-time shares split by whether a person's worst calendar-day
-- delay (estimate to delivery) was above zero.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS delivered,
           CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS estimated
    FROM (SELECT DISTINCT * FROM shop_orders)
),
c AS (SELECT DISTINCT * FROM customers),
per_person AS (
    SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS k,
           MAX(date_diff('day', o.estimated, o.delivered)) AS worst
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.delivered IS NOT NULL
    GROUP BY c.customer_unique_id
),
agg AS (
    SELECT CASE WHEN worst > 0 THEN ' Experienced Late Delivery' ELSE 'All Deliveries On-Time / Early' END AS logistics_experience,
           COUNT(*) AS persons,
           CAST(SUM(CASE WHEN k > 1 THEN 1 ELSE 0 END) AS HUGEINT) * 10000 AS nr,
           CAST(SUM(CASE WHEN k = 1 THEN 1 ELSE 0 END) AS HUGEINT) * 10000 AS n1,
           CAST(COUNT(*) AS HUGEINT) AS d
    FROM per_person
    GROUP BY 1
)
SELECT logistics_experience,
       CAST(persons AS BIGINT) AS total_customers_in_segment,
       CAST(CAST(sign(nr) * sign(d) * ((2 * abs(nr) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS repeat_buyer_rate_pct,
       CAST(CAST(sign(n1) * sign(d) * ((2 * abs(n1) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS one_time_buyer_rate_pct
FROM agg
ORDER BY logistics_experience

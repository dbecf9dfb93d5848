-- Review count and mean score for late and on-time delivered orders; each
-- distinct review row counts, a null score is counted but not averaged.
WITH o AS (
    SELECT order_id, order_status,
           CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS delivered,
           CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS estimated
    FROM (SELECT DISTINCT * FROM shop_orders)
),
r AS (SELECT DISTINCT * FROM order_reviews),
g AS (
    SELECT order_id,
           CASE WHEN date_diff('day', estimated, delivered) > 0 THEN ' Experienced Late Delivery'
                ELSE 'All Deliveries On-Time / Early' END AS logistics_experience
    FROM o
    WHERE order_status = 'delivered' AND delivered IS NOT NULL
),
agg AS (
    SELECT g.logistics_experience, COUNT(*) AS reviews,
           CAST(SUM(r.review_score) AS HUGEINT) * 100 AS n,
           CAST(NULLIF(COUNT(r.review_score), 0) AS HUGEINT) AS d
    FROM g JOIN r ON g.order_id = r.order_id
    GROUP BY g.logistics_experience
)
SELECT logistics_experience,
       CAST(reviews AS BIGINT) AS total_reviews_analyzed,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_customer_satisfaction_score
FROM agg
ORDER BY logistics_experience

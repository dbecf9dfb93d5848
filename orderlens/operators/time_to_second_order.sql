-- Kaplan-Meier estimate per group: at-risk counts by comparing every buyer with every day of return.
WITH o AS (
    SELECT c.customer_unique_id AS buyer, order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS bought,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS arrived, CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id)
    WHERE order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
),
valid AS (SELECT * FROM o WHERE bought IS NOT NULL AND arrived IS NOT NULL),
firsts AS (
    SELECT *, COALESCE(CAST(arrived AS DATE) > CAST(estimated AS DATE), FALSE) AS first_late
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY buyer ORDER BY bought, order_id) AS place FROM valid) WHERE place = 1
),
following AS (
    SELECT f.buyer, MIN(v.bought) AS again FROM firsts f JOIN valid v ON v.buyer = f.buyer AND v.bought > f.arrived GROUP BY f.buyer
),
watched AS (
    SELECT f.first_late, n.again,
           CAST(COALESCE(n.again, (SELECT MAX(bought) FROM valid)) AS DATE) - CAST(f.arrived AS DATE) AS day
    FROM firsts f LEFT JOIN following n USING (buyer)
),
kept AS (SELECT first_late, day, again IS NOT NULL AS returned FROM watched WHERE day >= 0),
days AS (SELECT first_late, day, COUNT(*) AS returned FROM kept WHERE returned GROUP BY ALL),
risk AS (
    SELECT d.first_late, d.day, d.returned, COUNT(*) AS at_risk
    FROM days d JOIN kept k ON k.first_late = d.first_late AND k.day >= d.day GROUP BY ALL
)
SELECT first_late, CAST(day AS INT) AS day, at_risk, returned,
       PRODUCT(1 - returned / at_risk) OVER (PARTITION BY first_late ORDER BY day) AS share_waiting
FROM risk

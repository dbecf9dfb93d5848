-- Review count, mean score and low-score share per calendar-day delay band.
WITH o AS (
    SELECT order_id, order_status,
           CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dlv,
           CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS est
    FROM (SELECT DISTINCT * FROM shop_orders)
),
b AS (
    SELECT order_id,
           CASE WHEN delay <= -15 THEN '<=-15' WHEN delay <= -8 THEN '-14..-8' WHEN delay <= -1 THEN '-7..-1'
                WHEN delay = 0 THEN '0' WHEN delay <= 3 THEN '1..3' WHEN delay <= 7 THEN '4..7'
                WHEN delay <= 14 THEN '8..14' WHEN delay <= 30 THEN '15..30' WHEN delay > 30 THEN '>30' END AS delay_band
    FROM (SELECT order_id, date_diff('day', est, dlv) AS delay FROM o WHERE order_status = 'delivered' AND dlv IS NOT NULL)
),
r AS (SELECT DISTINCT * FROM order_reviews),
g AS (
    SELECT b.delay_band, COUNT(*) AS reviews,
           CAST(SUM(r.review_score) AS HUGEINT) * 100 AS ns, CAST(NULLIF(COUNT(r.review_score), 0) AS HUGEINT) AS ds,
           CAST(COUNT(*) FILTER (WHERE r.review_score IN (1, 2)) AS HUGEINT) * 10000 AS nl
    FROM b JOIN r ON b.order_id = r.order_id
    WHERE b.delay_band IS NOT NULL
    GROUP BY b.delay_band
)
SELECT delay_band, CAST(reviews AS BIGINT) AS reviews,
       CAST(CAST(sign(ns) * ((2 * abs(ns) + ds) // (2 * ds)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_score,
       CAST(CAST((2 * nl + ds) // (2 * ds) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS low_score_pct
FROM g

-- Pearson correlation of calendar-day delay and review score over scored
-- reviews of delivered orders.
WITH o AS (
    SELECT order_id, order_status,
           CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dlv,
           CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS est
    FROM (SELECT DISTINCT * FROM shop_orders)
),
r AS (SELECT DISTINCT * FROM order_reviews),
p AS (
    SELECT CAST(date_diff('day', o.est, o.dlv) AS DOUBLE) AS x, CAST(r.review_score AS DOUBLE) AS y
    FROM o JOIN r ON o.order_id = r.order_id
    WHERE o.order_status = 'delivered' AND o.dlv IS NOT NULL AND r.review_score IS NOT NULL
      AND date_diff('day', o.est, o.dlv) IS NOT NULL
)
SELECT CAST(COUNT(*) AS BIGINT) AS pairs,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson_r,
       AVG(x) AS mean_delay, AVG(y) AS mean_score
FROM p

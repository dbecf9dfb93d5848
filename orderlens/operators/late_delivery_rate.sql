-- Raw rows delivered after the estimate (floored days > 0) as a percentage
-- of raw rows with a valid delivery date.
WITH t AS (
    SELECT CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS dlv,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS est
    FROM shop_orders
),
agg AS (
    SELECT COUNT(*) FILTER (WHERE floor(date_diff('second', est, dlv) / 86400.0) > 0) AS late,
           COUNT(dlv) AS delivered
    FROM t
),
r AS (
    SELECT late, delivered,
           CAST(CAST(sign(CAST(late AS HUGEINT) * 10000) * ((2 * CAST(late AS HUGEINT) * 10000 + delivered) // (2 * NULLIF(delivered, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS rate
    FROM agg
)
SELECT CAST(late AS BIGINT) AS late_orders, CAST(delivered AS BIGINT) AS orders_with_delivery,
       rate AS late_delivery_rate_pct, CAST(rate AS VARCHAR) || '%' AS late_delivery_rate_text
FROM r

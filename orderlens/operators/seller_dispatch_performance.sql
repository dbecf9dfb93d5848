-- Per seller: judged lines and the share handed to the carrier after the
-- line's shipping limit.
WITH o AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS car
    FROM (SELECT DISTINCT * FROM shop_orders)
),
i AS (
    SELECT order_id, seller_id,
           CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS lim
    FROM (SELECT DISTINCT * FROM order_items)
),
g AS (
    SELECT i.seller_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE o.car > i.lim) AS late_lines
    FROM i JOIN o ON i.order_id = o.order_id
    WHERE o.car IS NOT NULL AND i.lim IS NOT NULL
    GROUP BY i.seller_id
)
SELECT seller_id, CAST(lines AS BIGINT) AS lines, CAST(late_lines AS BIGINT) AS late_lines,
       CAST(CAST((2 * CAST(late_lines AS HUGEINT) * 10000 + lines) // (2 * lines) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS late_dispatch_pct
FROM g

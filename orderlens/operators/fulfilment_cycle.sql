-- Mean calendar days purchase->delivery, purchase->carrier and
-- carrier->delivery per month for delivered orders from 2017-02 on; each
-- mean rounded to one place on its own.
WITH o AS (
    SELECT order_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered
    FROM (SELECT DISTINCT * FROM shop_orders)
),
d AS (
    SELECT order_id, strftime(purchased, '%Y-%m') AS order_month,
           date_diff('day', CAST(purchased AS DATE), CAST(delivered AS DATE)) AS total,
           date_diff('day', CAST(purchased AS DATE), CAST(carrier AS DATE)) AS warehouse,
           date_diff('day', CAST(carrier AS DATE), CAST(delivered AS DATE)) AS shipping
    FROM o
    WHERE order_status = 'delivered' AND purchased IS NOT NULL AND carrier IS NOT NULL
      AND delivered IS NOT NULL AND strftime(purchased, '%Y-%m') >= '2017-02'
),
agg AS (
    SELECT order_month, COUNT(DISTINCT order_id) AS orders,
           CAST(SUM(total) AS HUGEINT) * 10 AS nt,
           CAST(SUM(warehouse) AS HUGEINT) * 10 AS nw,
           CAST(SUM(shipping) AS HUGEINT) * 10 AS ns,
           CAST(COUNT(*) AS HUGEINT) AS c
    FROM d
    GROUP BY order_month
)
SELECT order_month,
       CAST(orders AS BIGINT) AS total_orders,
       CAST(CAST(sign(nt) * ((2 * abs(nt) + c) // (2 * c)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS total_delivery_days,
       CAST(CAST(sign(nw) * ((2 * abs(nw) + c) // (2 * c)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS warehouse_days,
       CAST(CAST(sign(ns) * ((2 * abs(ns) + c) // (2 * c)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS shipping_days
FROM agg
ORDER BY order_month

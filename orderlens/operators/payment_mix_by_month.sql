-- Payments, orders, value share and mean installments per purchase month
-- and payment type; payments of unknown orders drop out.
WITH o AS (
    SELECT order_id,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS order_month
    FROM (SELECT DISTINCT * FROM shop_orders)
),
p AS (SELECT DISTINCT * FROM order_payments),
g AS (
    SELECT o.order_month, p.payment_type, COUNT(*) AS payments, COUNT(DISTINCT p.order_id) AS orders,
           SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS v,
           CAST(SUM(p.payment_installments) AS HUGEINT) * 100 AS ni, CAST(COUNT(p.payment_installments) AS HUGEINT) AS di
    FROM p JOIN o ON p.order_id = o.order_id
    GROUP BY o.order_month, p.payment_type
),
w AS (
    SELECT *, CAST(v * 100 AS HUGEINT) * 10000 AS n,
           CAST(NULLIF(SUM(v) OVER (PARTITION BY order_month) * 100, 0) AS HUGEINT) AS d
    FROM g
)
SELECT order_month, payment_type, CAST(payments AS BIGINT) AS payments, CAST(orders AS BIGINT) AS orders,
       CAST(v AS DECIMAL(18,2)) AS payment_value,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS value_share_pct,
       CAST(CAST(sign(ni) * ((2 * abs(ni) + di) // (2 * NULLIF(di, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_installments
FROM w
ORDER BY order_month ASC NULLS FIRST, payment_type

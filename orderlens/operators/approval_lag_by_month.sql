-- Mean and largest purchase-to-approval hours per purchase month, with the
-- number of orders that month lacking a valid approval time.
WITH o AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pur,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS apr
    FROM (SELECT DISTINCT * FROM shop_orders)
),
g AS (
    SELECT strftime(pur, '%Y-%m') AS order_month,
           COUNT(DISTINCT CASE WHEN apr IS NOT NULL THEN order_id END) AS approved_orders,
           CAST(SUM(date_diff('second', pur, apr)) AS HUGEINT) * 100 AS ns,
           CAST(NULLIF(COUNT(apr), 0) AS HUGEINT) * 3600 AS ds,
           CAST(MAX(date_diff('second', pur, apr)) AS HUGEINT) * 100 AS nm,
           COUNT(DISTINCT CASE WHEN apr IS NULL THEN order_id END) AS unapproved_orders
    FROM o WHERE pur IS NOT NULL
    GROUP BY 1
)
SELECT order_month, CAST(approved_orders AS BIGINT) AS approved_orders,
       CAST(CAST(sign(ns) * ((2 * abs(ns) + ds) // (2 * ds)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_approval_hours,
       CAST(CAST(sign(nm) * ((2 * abs(nm) + 3600) // 7200) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS max_approval_hours,
       CAST(unapproved_orders AS BIGINT) AS unapproved_orders
FROM g

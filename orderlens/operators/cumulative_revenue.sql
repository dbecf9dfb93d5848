-- Running totals of revenue and orders by purchase month (null months out).
WITH o AS (
    SELECT order_id, order_status,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sales_month
    FROM (SELECT DISTINCT * FROM shop_orders)
),
i AS (SELECT DISTINCT * FROM order_items),
m AS (
    SELECT o.sales_month, SUM(CAST(i.price AS DECIMAL(18,2))) AS r, COUNT(DISTINCT o.order_id) AS k
    FROM o JOIN i ON o.order_id = i.order_id
    WHERE o.order_status IN ('delivered', 'shipped') AND o.sales_month IS NOT NULL
    GROUP BY o.sales_month
)
SELECT sales_month,
       CAST(r AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(r) OVER (ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative_revenue,
       CAST(SUM(k) OVER (ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_orders
FROM m
ORDER BY sales_month

-- Monthly revenue, the previous sales month's revenue and the growth rate:
-- round, lag over all months, then keep months from 2017-02 on.
WITH o AS (
    SELECT order_id, order_status,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sales_month
    FROM (SELECT DISTINCT * FROM shop_orders)
),
i AS (SELECT DISTINCT * FROM order_items),
rev AS (
    SELECT o.sales_month, CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS cur
    FROM o JOIN i ON o.order_id = i.order_id
    WHERE o.order_status IN ('delivered', 'shipped')
    GROUP BY o.sales_month
),
lagged AS (
    SELECT sales_month, cur, LAG(cur, 1) OVER (ORDER BY sales_month ASC NULLS FIRST) AS prev
    FROM rev
),
parts AS (
    SELECT sales_month, cur, prev,
           CAST((cur - prev) * 100 AS HUGEINT) * 10000 AS n,
           CAST(NULLIF(prev * 100, 0) AS HUGEINT) AS d
    FROM lagged
    WHERE sales_month >= '2017-02'
)
SELECT sales_month,
       cur AS sales_revenue,
       prev AS previous_month_sales,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS sales_growth_rate_pct
FROM parts
ORDER BY sales_month

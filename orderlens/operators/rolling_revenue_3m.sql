-- Monthly revenue over every calendar month from the first to the last
-- with sales (gaps as 0.00) and the mean of this and the two months before.
WITH o AS (
    SELECT order_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
i AS (SELECT DISTINCT * FROM order_items),
rev AS (
    SELECT CAST(date_trunc('month', o.ts) AS DATE) AS m, SUM(CAST(i.price AS DECIMAL(18,2))) AS r
    FROM o JOIN i ON o.order_id = i.order_id
    WHERE o.order_status IN ('delivered', 'shipped') AND o.ts IS NOT NULL
    GROUP BY 1
),
cal AS (
    SELECT CAST(unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM rev
),
filled AS (
    SELECT cal.m, COALESCE(rev.r, 0) AS r FROM cal LEFT JOIN rev ON cal.m = rev.m
),
w AS (
    SELECT m, r,
           CAST(SUM(r) OVER (ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS n,
           CAST(COUNT(*) OVER (ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) AS d
    FROM filled
)
SELECT strftime(m, '%Y-%m') AS sales_month,
       CAST(r AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS moving_avg_3m
FROM w
ORDER BY sales_month

-- Orders per calendar day from the first to the last purchase date, empty
-- days as 0, with the mean over the day and the six days before it.
WITH o AS (
    SELECT DISTINCT order_id,
           CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS d
    FROM (SELECT DISTINCT * FROM shop_orders)
),
daily AS (SELECT d, COUNT(DISTINCT order_id) AS k FROM o WHERE d IS NOT NULL GROUP BY d),
cal AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily),
f AS (SELECT cal.d, COALESCE(daily.k, 0) AS k FROM cal LEFT JOIN daily ON cal.d = daily.d),
w AS (SELECT d, k, CAST(SUM(k) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS HUGEINT) * 100 AS n FROM f)
SELECT d AS order_date, CAST(k AS BIGINT) AS orders,
       CAST(CAST((2 * n + 7) // 14 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS orders_7d_avg
FROM w
ORDER BY order_date

-- Net and gross value per order and purchase month, each quotient taken
-- from the unrounded sums and rounded once, half away from zero.
WITH o AS (
    SELECT order_id, order_status,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sales_month
    FROM (SELECT DISTINCT * FROM shop_orders)
),
i AS (SELECT DISTINCT * FROM order_items),
agg AS (
    SELECT o.sales_month,
           SUM(CAST(i.price AS DECIMAL(18,2))) AS p,
           CAST(SUM(CAST(i.price AS DECIMAL(18,2))) * 100 AS HUGEINT) AS np,
           CAST(SUM(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) * 100 AS HUGEINT) AS ng,
           CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) AS d
    FROM o JOIN i ON o.order_id = i.order_id
    WHERE o.order_status IN ('delivered', 'shipped')
    GROUP BY o.sales_month
)
SELECT sales_month,
       CAST(p AS DECIMAL(18,2)) AS monthly_pure_sales,
       CAST(d AS BIGINT) AS monthly_orders_volume,
       CAST(CAST(sign(np) * sign(d) * ((2 * abs(np) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS average_purchase_value_apv,
       CAST(CAST(sign(ng) * sign(d) * ((2 * abs(ng) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS gross_average_purchase_value
FROM agg
ORDER BY sales_month ASC NULLS FIRST

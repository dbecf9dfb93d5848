-- Category performance of delivered orders under English names, keeping
-- the original name where no translation exists.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
t AS (SELECT DISTINCT * FROM category_translation),
agg AS (
    SELECT COALESCE(t.product_category_name_english, p.product_category_name) AS category_english,
           COUNT(DISTINCT o.order_id) AS orders,
           SUM(CAST(i.price AS DECIMAL(18,2))) AS price_sum,
           SUM(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) AS gross_sum,
           CAST(SUM(CAST(i.freight_value AS DECIMAL(18,2))) * 100 AS HUGEINT) * 10000 AS n,
           CAST(NULLIF(SUM(CAST(i.price AS DECIMAL(18,2))) * 100, 0) AS HUGEINT) AS d
    FROM o
    JOIN i ON o.order_id = i.order_id
    JOIN p ON i.product_id = p.product_id
    LEFT JOIN t ON p.product_category_name = t.product_category_name
    WHERE o.order_status = 'delivered' AND p.product_category_name IS NOT NULL
    GROUP BY 1
)
SELECT category_english,
       CAST(orders AS BIGINT) AS total_orders_volume,
       CAST(price_sum AS DECIMAL(18,2)) AS pure_sales_revenue,
       CAST(gross_sum AS DECIMAL(18,2)) AS gross_merchandise_value,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS logistics_cost_ratio_pct
FROM agg

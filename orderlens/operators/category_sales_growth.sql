-- Each category's monthly revenue against its previous month with sales.
WITH o AS (
    SELECT order_id, order_status,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sales_month
    FROM (SELECT DISTINCT * FROM shop_orders)
),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
m AS (
    SELECT p.product_category_name AS product_category, o.sales_month,
           CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM o JOIN i ON o.order_id = i.order_id JOIN p ON i.product_id = p.product_id
    WHERE o.order_status IN ('delivered', 'shipped') AND o.sales_month IS NOT NULL
      AND p.product_category_name IS NOT NULL
    GROUP BY 1, 2
),
l AS (
    SELECT *, LAG(revenue) OVER (PARTITION BY product_category ORDER BY sales_month) AS previous_revenue FROM m
),
q AS (
    SELECT *, CAST((revenue - previous_revenue) * 100 AS HUGEINT) * 10000 AS n,
           CAST(NULLIF(previous_revenue * 100, 0) AS HUGEINT) AS d
    FROM l
)
SELECT product_category, sales_month, revenue, previous_revenue,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS growth_pct
FROM q

-- Orders, product revenue and gross value per purchase month for delivered
-- and shipped orders with lines; an invalid purchase time is a null month.
WITH o AS (
    SELECT DISTINCT order_id, order_status,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sales_month
    FROM (SELECT DISTINCT * FROM shop_orders)
),
i AS (SELECT DISTINCT * FROM order_items)
SELECT o.sales_month,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders_volume,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS pure_sales_revenue,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gross_merchandise_value
FROM o JOIN i ON o.order_id = i.order_id
WHERE o.order_status IN ('delivered', 'shipped')
GROUP BY o.sales_month
ORDER BY o.sales_month ASC NULLS FIRST

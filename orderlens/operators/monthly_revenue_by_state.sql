-- Revenue, gross value and orders per purchase month and customer state,
-- delivered and shipped orders with lines and a customer record.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           strftime(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sales_month
    FROM (SELECT DISTINCT * FROM shop_orders)
),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items)
SELECT o.sales_month, c.customer_state AS state,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders_volume,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS pure_sales_revenue,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gross_merchandise_value
FROM o
JOIN i ON o.order_id = i.order_id
JOIN c ON o.customer_id = c.customer_id
WHERE o.order_status IN ('delivered', 'shipped')
GROUP BY o.sales_month, c.customer_state

-- One row per order: status, month, line count, price, freight and paid sums.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (
    SELECT order_id, COUNT(*) AS lines, SUM(CAST(price AS DECIMAL(18,2))) AS items_price,
           SUM(CAST(freight_value AS DECIMAL(18,2))) AS items_freight
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
),
p AS (
    SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
)
SELECT o.order_id, o.order_status,
       strftime(CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS purchase_month,
       CAST(COALESCE(i.lines, 0) AS BIGINT) AS lines,
       CAST(i.items_price AS DECIMAL(18,2)) AS items_price,
       CAST(i.items_freight AS DECIMAL(18,2)) AS items_freight,
       CAST(p.paid AS DECIMAL(18,2)) AS paid
FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id

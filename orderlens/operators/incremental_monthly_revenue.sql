-- Monthly revenue computed in full before and after the changes are merged in.
WITH so AS (SELECT DISTINCT * FROM shop_orders),
si AS (SELECT DISTINCT * FROM order_items),
co AS (
    SELECT * EXCLUDE (extracted_at, place) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END DESC) AS place
        FROM order_changes WHERE CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
    WHERE place = 1
),
ci AS (
    SELECT * EXCLUDE (extracted_at, place) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, order_item_id ORDER BY CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END DESC) AS place
        FROM order_item_changes WHERE CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
    WHERE place = 1
),
mo AS (SELECT * FROM co UNION ALL SELECT * FROM so WHERE order_id NOT IN (SELECT order_id FROM co)),
mi AS (SELECT * FROM ci UNION ALL SELECT * FROM si ANTI JOIN ci USING (order_id, order_item_id)),
before AS (
    SELECT strftime(CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sales_month, COUNT(DISTINCT o.order_id) AS total_orders_volume,
           CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS pure_sales_revenue,
           CAST(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gross_merchandise_value
    FROM so o JOIN si l ON o.order_id = l.order_id WHERE order_status IN ('delivered', 'shipped') GROUP BY 1
),
after AS (
    SELECT strftime(CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sales_month, COUNT(DISTINCT o.order_id) AS total_orders_volume,
           CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS pure_sales_revenue,
           CAST(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gross_merchandise_value
    FROM mo o JOIN mi l ON o.order_id = l.order_id WHERE order_status IN ('delivered', 'shipped') GROUP BY 1
)
SELECT a.*, b.total_orders_volume IS NULL OR a.total_orders_volume <> b.total_orders_volume
            OR a.pure_sales_revenue IS DISTINCT FROM b.pure_sales_revenue
            OR a.gross_merchandise_value IS DISTINCT FROM b.gross_merchandise_value AS changed
FROM after a LEFT JOIN before b ON a.sales_month IS NOT DISTINCT FROM b.sales_month

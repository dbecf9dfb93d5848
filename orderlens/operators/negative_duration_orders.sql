-- Orders whose valid timestamps run backwards, one row per failed check.
WITH o AS (
    SELECT order_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pur,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS apr,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS car,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS dlv
    FROM (SELECT DISTINCT * FROM shop_orders)
),
c AS (
    SELECT order_id, order_status, 'approved_before_purchase' AS check_name, date_diff('second', apr, pur) AS gap FROM o
    UNION ALL SELECT order_id, order_status, 'carrier_before_purchase', date_diff('second', car, pur) FROM o
    UNION ALL SELECT order_id, order_status, 'delivery_before_carrier', date_diff('second', dlv, car) FROM o
    UNION ALL SELECT order_id, order_status, 'delivery_before_purchase', date_diff('second', dlv, pur) FROM o
)
SELECT order_id, order_status, check_name, CAST(gap // 3600 AS BIGINT) AS hours
FROM c WHERE gap > 0

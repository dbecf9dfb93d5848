-- One event row per order and lifecycle step with a valid time; the step is
-- one plus the number of the order's strictly earlier events.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
e AS (
    SELECT order_id, order_status, 'purchased' AS event, order_purchase_timestamp AS t FROM o
    UNION ALL SELECT order_id, order_status, 'approved', order_approved_at FROM o
    UNION ALL SELECT order_id, order_status, 'handed_to_carrier', order_delivered_carrier_date FROM o
    UNION ALL SELECT order_id, order_status, 'delivered', order_delivered_customer_date FROM o
    UNION ALL SELECT order_id, order_status, 'estimated_delivery', order_estimated_delivery_date FROM o
),
v AS (
    SELECT order_id, order_status, event,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM e
)
SELECT order_id, order_status, event, event_time,
       CAST(RANK() OVER (PARTITION BY order_id ORDER BY event_time) AS INTEGER) AS step
FROM v WHERE event_time IS NOT NULL
ORDER BY order_id, event_time, event

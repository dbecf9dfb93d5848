-- Orders delivered a positive number of whole days after the estimate.
SELECT order_id, arrival_delay_days FROM (
    SELECT order_id, CAST(floor(date_diff('second', CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) / 86400.0) AS BIGINT) AS arrival_delay_days
    FROM (SELECT DISTINCT * FROM shop_orders)
) WHERE arrival_delay_days > 0

-- Every raw order row with the floored whole days from estimate to delivery.
SELECT * EXCLUDE (dlv, est),
       CAST(floor(date_diff('second', est, dlv) / 86400.0) AS BIGINT) AS arrival_delay_days
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS dlv,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS est
    FROM shop_orders
)

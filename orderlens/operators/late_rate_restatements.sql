-- Every report built from scratch: each order's latest extract before the report's day.
WITH seen AS (
    SELECT DISTINCT order_id, order_status, CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END AS taken_at,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS bought,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS arrived,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated
    FROM order_changes
),
reports AS (
    SELECT CAST(UNNEST(generate_series(DATE_TRUNC('month', MIN(taken_at)) + INTERVAL 1 MONTH, DATE_TRUNC('month', MAX(taken_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS report_date
    FROM seen
),
states AS (
    SELECT r.report_date, s.*,
           ROW_NUMBER() OVER (PARTITION BY r.report_date, s.order_id ORDER BY s.taken_at DESC) AS place
    FROM reports r JOIN seen s ON s.taken_at < r.report_date
),
counted AS (
    SELECT report_date, strftime(bought, '%Y-%m') AS order_month, COUNT(*) AS orders,
           COUNT(*) FILTER (order_status = 'delivered' AND arrived IS NOT NULL) AS delivered,
           COUNT(*) FILTER (order_status = 'delivered' AND CAST(arrived AS DATE) > CAST(estimated AS DATE)) AS late
    FROM states WHERE place = 1 AND bought IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN delivered > 0 THEN CAST((20000 * CAST(late AS HUGEINT) + delivered) // (2 * delivered) AS DECIMAL(18,2)) / 100 END::DECIMAL(18,2) AS late_pct
FROM counted

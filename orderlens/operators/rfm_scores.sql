-- Recency, frequency and spend per person with 1-5 scores by position:
-- score = 1 + floor(5 c / n), c = persons with a strictly worse value.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS d
    FROM (SELECT DISTINCT * FROM shop_orders)
),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
rows_ AS (
    SELECT c.customer_unique_id AS person, o.order_id, o.d,
           CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS g
    FROM o JOIN c ON o.customer_id = c.customer_id JOIN i ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
),
ref AS (SELECT MAX(d) + 1 AS dd FROM rows_),
p AS (
    SELECT person, date_diff('day', MAX(d), (SELECT dd FROM ref)) AS recency_days,
           COUNT(DISTINCT order_id) AS frequency, CAST(COALESCE(SUM(g), 0) AS DECIMAL(18,2)) AS monetary
    FROM rows_ GROUP BY person
),
r AS (
    SELECT *, COUNT(*) OVER () AS n,
           RANK() OVER (ORDER BY recency_days DESC) - 1 AS cr,
           RANK() OVER (ORDER BY frequency) - 1 AS cf,
           RANK() OVER (ORDER BY monetary) - 1 AS cm
    FROM p
)
SELECT person AS customer_unique_id, CAST(recency_days AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency, monetary,
       CAST(1 + (5 * cr) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * cf) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * cm) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * cr) // n AS VARCHAR) || CAST(1 + (5 * cf) // n AS VARCHAR) || CAST(1 + (5 * cm) // n AS VARCHAR) AS rfm_cell
FROM r

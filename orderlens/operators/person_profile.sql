-- One row per person: records, sorted states, orders, purchase span and the
-- state of the record with most orders (ties to the first state).
WITH c AS (SELECT DISTINCT * FROM customers WHERE customer_unique_id IS NOT NULL),
o AS (
    SELECT order_id, customer_id,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
r AS (
    SELECT c.customer_unique_id AS person, c.customer_id, c.customer_state,
           COUNT(DISTINCT o.order_id) AS n, MIN(o.ts) AS first_ts, MAX(o.ts) AS last_ts
    FROM c LEFT JOIN o ON c.customer_id = o.customer_id
    GROUP BY 1, 2, 3
),
h AS (
    SELECT person, customer_state AS home_state
    FROM (SELECT person, customer_state, ROW_NUMBER() OVER (PARTITION BY person ORDER BY n DESC, customer_state) AS k FROM r)
    WHERE k = 1
)
SELECT r.person AS customer_unique_id, CAST(COUNT(DISTINCT r.customer_id) AS BIGINT) AS customer_records,
       list_sort(list(DISTINCT r.customer_state)) AS states, CAST(SUM(r.n) AS BIGINT) AS orders,
       MIN(r.first_ts) AS first_purchase, MAX(r.last_ts) AS last_purchase, h.home_state
FROM r JOIN h ON r.person = h.person
GROUP BY r.person, h.home_state

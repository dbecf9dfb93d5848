-- Persons by month of first delivered order and their activity k months later.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
c AS (SELECT DISTINCT * FROM customers),
a AS (
    SELECT DISTINCT c.customer_unique_id AS person, year(o.ts) * 12 + month(o.ts) - 1 AS m
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL AND o.ts IS NOT NULL
),
f AS (SELECT person, MIN(m) AS cohort FROM a GROUP BY person),
g AS (
    SELECT f.cohort, a.m - f.cohort AS month_offset, COUNT(DISTINCT a.person) AS active_buyers
    FROM a JOIN f ON a.person = f.person GROUP BY 1, 2
),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort)
SELECT printf('%04d-%02d', g.cohort // 12, g.cohort % 12 + 1) AS cohort_month,
       CAST(g.month_offset AS INTEGER) AS month_offset,
       CAST(g.active_buyers AS BIGINT) AS active_buyers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(CAST((2 * CAST(g.active_buyers AS HUGEINT) * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS retention_pct
FROM g JOIN s ON g.cohort = s.cohort
ORDER BY cohort_month, month_offset

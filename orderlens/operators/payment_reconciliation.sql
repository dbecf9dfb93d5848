-- Orders whose payments and lines differ by more than a cent or lack a side.
WITH l AS (
    SELECT order_id, SUM(COALESCE(CAST(price AS DECIMAL(18,2)), 0) + COALESCE(CAST(freight_value AS DECIMAL(18,2)), 0)) AS line_total
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
),
p AS (
    SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid_total
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
),
b AS (
    SELECT COALESCE(l.order_id, p.order_id) AS order_id, l.line_total, p.paid_total,
           COALESCE(p.paid_total, 0) - COALESCE(l.line_total, 0) AS difference
    FROM l FULL OUTER JOIN p ON l.order_id = p.order_id
)
SELECT order_id, CAST(line_total AS DECIMAL(18,2)) AS line_total, CAST(paid_total AS DECIMAL(18,2)) AS paid_total,
       CAST(difference AS DECIMAL(18,2)) AS difference,
       CASE WHEN paid_total IS NULL THEN 'no_payment' WHEN line_total IS NULL THEN 'no_lines' ELSE 'mismatch' END AS issue
FROM b
WHERE abs(difference) > 0.01
ORDER BY order_id

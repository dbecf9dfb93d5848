-- Pairs of different products in at least two common orders, by listing every pair.
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS orders FROM order_items),
per AS (SELECT product_id, COUNT(*) AS orders FROM i GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS support
    FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
    HAVING COUNT(*) >= 2
)
SELECT product_a, product_b, CAST(support AS BIGINT) AS support,
       CAST(support AS DOUBLE) / pa.orders AS confidence_ab,
       CAST(support AS DOUBLE) * (SELECT orders FROM n) / (pa.orders * pb.orders) AS lift
FROM pairs
JOIN per pa ON pa.product_id = product_a
JOIN per pb ON pb.product_id = product_b
ORDER BY support DESC, product_a, product_b

-- Mean review score per order, rounded half away from zero to 2 places.
WITH g AS (
    SELECT order_id, CAST(SUM(review_score) AS HUGEINT) * 100 AS n, CAST(NULLIF(COUNT(review_score), 0) AS HUGEINT) AS d
    FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id
)
SELECT order_id, CAST(CAST((2 * n + d) // (2 * d) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_score FROM g

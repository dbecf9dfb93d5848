-- Per score: reviews, reviews with a non-blank comment, and mean trimmed length.
WITH r AS (
    SELECT review_score,
           NULLIF(regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g'), '') AS c
    FROM (SELECT DISTINCT * FROM order_reviews)
),
g AS (
    SELECT review_score, COUNT(*) AS reviews, COUNT(c) AS with_comment,
           CAST(SUM(length(c)) AS HUGEINT) * 10 AS nl, CAST(NULLIF(COUNT(c), 0) AS HUGEINT) AS dl
    FROM r GROUP BY review_score
)
SELECT CAST(review_score AS INTEGER) AS review_score, CAST(reviews AS BIGINT) AS reviews,
       CAST(with_comment AS BIGINT) AS with_comment,
       CAST(CAST((2 * CAST(with_comment AS HUGEINT) * 10000 + reviews) // (2 * reviews) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS comment_rate_pct,
       CAST(CAST((2 * nl + dl) // (2 * dl) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS avg_comment_chars
FROM g
ORDER BY review_score ASC NULLS FIRST

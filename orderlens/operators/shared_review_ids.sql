-- Review ids on two or more orders, their orders and scores, and whether
-- all their comment texts are equal (two nulls being equal).
WITH r AS (SELECT DISTINCT * FROM order_reviews)
SELECT review_id, list_sort(list(DISTINCT order_id)) AS orders,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       list_sort(list(DISTINCT review_score) FILTER (WHERE review_score IS NOT NULL)) AS scores,
       (COUNT(review_comment_message) = 0
        OR (COUNT(review_comment_message) = COUNT(*) AND MIN(review_comment_message) = MAX(review_comment_message))) AS same_text
FROM r
GROUP BY review_id
HAVING COUNT(DISTINCT order_id) >= 2
ORDER BY review_id

-- Word occurrences and reviews holding each word, per review score.
WITH t AS (SELECT DISTINCT review_id, review_score, review_comment_message FROM order_reviews),
w AS (
    SELECT review_id, review_score,
           unnest(list_transform(regexp_extract_all(review_comment_message, '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS word
    FROM t WHERE review_comment_message IS NOT NULL
)
SELECT CAST(review_score AS INTEGER) AS review_score, word,
       CAST(COUNT(*) AS BIGINT) AS occurrences, CAST(COUNT(DISTINCT review_id) AS BIGINT) AS reviews
FROM w
GROUP BY review_score, word
ORDER BY review_score ASC NULLS FIRST, occurrences DESC, word

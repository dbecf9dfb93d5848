-- Mean and largest days from review creation to answer per score.
WITH r AS (
    SELECT review_score,
           CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS cr,
           CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS an
    FROM (SELECT DISTINCT * FROM order_reviews)
),
g AS (
    SELECT review_score, COUNT(*) AS reviews,
           CAST(SUM(date_diff('second', cr, an)) AS HUGEINT) * 100 AS ns, CAST(COUNT(*) AS HUGEINT) * 86400 AS ds,
           CAST(MAX(date_diff('second', cr, an)) AS HUGEINT) * 100 AS nm
    FROM r WHERE cr IS NOT NULL AND an IS NOT NULL GROUP BY review_score
)
SELECT CAST(review_score AS INTEGER) AS review_score, CAST(reviews AS BIGINT) AS reviews,
       CAST(CAST(sign(ns) * ((2 * abs(ns) + ds) // (2 * ds)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_answer_days,
       CAST(CAST(sign(nm) * ((2 * abs(nm) + 86400) // 172800) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS max_answer_days
FROM g

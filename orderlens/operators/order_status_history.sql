-- Periods of equal status per order: an extract belongs to the period numbered by the status changes up to it.
WITH seen AS (
    SELECT order_id, order_status, CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END AS taken_at
    FROM (SELECT DISTINCT * FROM order_changes)
),
marked AS (
    SELECT *, CASE WHEN order_status IS NOT DISTINCT FROM LAG(order_status) OVER w AND ROW_NUMBER() OVER w > 1 THEN 0 ELSE 1 END AS starts
    FROM seen WHERE taken_at IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY taken_at)
),
numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY order_id ORDER BY taken_at) AS period FROM marked),
periods AS (
    SELECT order_id, order_status, period, MIN(taken_at) AS valid_from, COUNT(*) AS extracts
    FROM numbered GROUP BY order_id, order_status, period
)
SELECT p.order_id, p.order_status, p.valid_from, n.valid_from AS valid_to, n.valid_from IS NULL AS is_current, p.extracts
FROM periods p LEFT JOIN periods n ON n.order_id = p.order_id AND n.period = p.period + 1

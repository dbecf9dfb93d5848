-- Missing values per column of the raw orders (null or a null token).
WITH tok AS (SELECT ['', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'] AS v),
u AS (
    UNPIVOT (SELECT * FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE value
),
present AS (
    SELECT column_name, COUNT(*) FILTER (WHERE NOT list_contains((SELECT v FROM tok), value)) AS k
    FROM u GROUP BY column_name
)
SELECT c.column_name, CAST((SELECT COUNT(*) FROM shop_orders) - COALESCE(p.k, 0) AS BIGINT) AS null_count
FROM (SELECT column_name FROM (DESCRIBE shop_orders)) c
LEFT JOIN present p ON p.column_name = c.column_name

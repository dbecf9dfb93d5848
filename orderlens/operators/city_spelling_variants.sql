-- City spellings grouped per state by their trimmed, accent-free, lower-case key.
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT customer_state,
       lower(strip_accents(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'))) AS city_key,
       list_sort(list(DISTINCT customer_city)) AS spellings,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM c
GROUP BY 1, 2
ORDER BY 1, 2

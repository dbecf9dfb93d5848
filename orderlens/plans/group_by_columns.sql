-- Customer records per state and city.
SELECT customer_state, customer_city, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT DISTINCT * FROM customers) GROUP BY 1, 2

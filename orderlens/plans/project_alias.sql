-- Each customer record's person and state under report names.
SELECT customer_unique_id AS person, customer_state AS state FROM (SELECT DISTINCT * FROM customers)

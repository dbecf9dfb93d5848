-- Order lines with rows equal in every column kept once.
SELECT DISTINCT * FROM order_items

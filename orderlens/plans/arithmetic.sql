-- Per line: gross value, price less freight, and price times 100.
SELECT order_id, order_item_id,
       CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) AS gross,
       CAST(price AS DECIMAL(18,2)) - CAST(freight_value AS DECIMAL(18,2)) AS net_of_freight,
       CAST(price AS DECIMAL(18,2)) * 100 AS price_cents
FROM (SELECT DISTINCT * FROM order_items)

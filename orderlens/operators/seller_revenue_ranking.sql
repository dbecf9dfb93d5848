-- Sellers ranked by revenue within their state, with their share of it.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT DISTINCT * FROM sellers),
per AS (
    SELECT s.seller_state, s.seller_id, COUNT(DISTINCT i.order_id) AS orders,
           CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM i JOIN o ON i.order_id = o.order_id JOIN s ON i.seller_id = s.seller_id
    WHERE o.order_status IN ('delivered', 'shipped')
    GROUP BY s.seller_state, s.seller_id
),
w AS (
    SELECT *, CAST(revenue * 100 AS HUGEINT) * 10000 AS n,
           CAST(NULLIF(SUM(revenue) OVER (PARTITION BY seller_state) * 100, 0) AS HUGEINT) AS d,
           RANK() OVER (PARTITION BY seller_state ORDER BY revenue DESC NULLS LAST) AS state_rank
    FROM per
)
SELECT seller_state, seller_id, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS state_share_pct,
       CAST(state_rank AS INTEGER) AS state_rank
FROM w
ORDER BY seller_state, state_rank, seller_id

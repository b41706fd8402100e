-- Per category: products sold, units, revenue, profit, margin and revenue rank.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
i AS (SELECT DISTINCT * FROM ec_order_items),
p AS (SELECT DISTINCT * FROM ec_products),
a AS (
    SELECT p.category,
           count(DISTINCT p.product_id) AS product_count,
           sum(i.quantity) AS units_sold,
           sum(i.quantity * i.unit_price) AS revenue,
           sum(i.quantity * p.cost) AS cost
    FROM i JOIN o ON i.order_id = o.order_id JOIN p ON i.product_id = p.product_id
    GROUP BY p.category
), c AS (
    SELECT *, revenue - cost AS profit, CAST((revenue - cost) * 100 AS HUGEINT) AS pc, CAST(revenue * 100 AS HUGEINT) AS rc FROM a
)
SELECT category,
       CAST(product_count AS BIGINT) AS product_count,
       CAST(units_sold AS BIGINT) AS units_sold,
       CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(profit AS DECIMAL(20,2)) AS profit,
       CAST(CAST(sign(pc) * sign(rc) * ((2 * abs(pc) * 10000 + abs(rc)) // (2 * abs(nullif(rc, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS profit_margin,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM c

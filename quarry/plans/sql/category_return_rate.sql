-- Per category: units and line revenue of completed or returned orders, and the share that was returned.
WITH o AS (
    SELECT DISTINCT order_id, lower(rtrim(status)) AS s FROM ec_orders
    WHERE lower(rtrim(status)) IN ('completed', 'returned')
),
i AS (SELECT DISTINCT * FROM ec_order_items),
p AS (SELECT DISTINCT * FROM ec_products),
a AS (
    SELECT p.category,
           sum(i.quantity) AS gu,
           coalesce(sum(CASE WHEN o.s = 'returned' THEN i.quantity END), 0) AS ru,
           sum(i.quantity * i.unit_price) AS gr,
           coalesce(sum(CASE WHEN o.s = 'returned' THEN i.quantity * i.unit_price END), 0) AS rr
    FROM i JOIN o ON i.order_id = o.order_id JOIN p ON i.product_id = p.product_id
    GROUP BY p.category
), c AS (
    SELECT *, CAST(rr * 100 AS HUGEINT) AS rc, CAST(gr * 100 AS HUGEINT) AS gc FROM a
)
SELECT category,
       CAST(gu AS BIGINT) AS gross_units,
       CAST(ru AS BIGINT) AS returned_units,
       CAST(gr AS DECIMAL(20,2)) AS gross_revenue,
       CAST(rr AS DECIMAL(20,2)) AS returned_revenue,
       CAST(CAST(sign(rc) * sign(gc) * ((2 * abs(rc) * 10000 + abs(gc)) // (2 * abs(nullif(gc, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_return_rate,
       CAST(CAST(sign(ru) * sign(gu) * ((2 * abs(ru) * 10000 + abs(gu)) // (2 * abs(nullif(gu, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS unit_return_rate
FROM c

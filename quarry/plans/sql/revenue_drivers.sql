-- Yearly revenue change per category by new products, dropped products, volume and prices.
WITH o AS (SELECT DISTINCT order_id, year(order_date) AS y FROM ec_orders
           WHERE lower(rtrim(status)) = 'completed' AND order_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM ec_order_items WHERE quantity > 0 AND unit_price IS NOT NULL),
p AS (SELECT DISTINCT product_id, lower(rtrim(category)) AS category FROM ec_products),
s AS (SELECT y, category, product_id, sum(quantity) AS u, sum(quantity * unit_price) AS r
      FROM i JOIN o USING (order_id) JOIN p USING (product_id) GROUP BY ALL),
j AS (SELECT coalesce(b.y, a.y + 1) AS y, coalesce(b.category, a.category) AS category,
             a.u AS u0, a.r AS r0, b.u AS u1, b.r AS r1
      FROM s a FULL JOIN s b ON a.product_id = b.product_id AND b.y = a.y + 1),
e AS (SELECT *, CASE WHEN u0 IS NOT NULL AND u1 IS NOT NULL
                     THEN CAST((u1 - u0) * CAST(r0 * 100 AS HUGEINT) * 1000000000 // u0 AS HUGEINT) END AS v FROM j)
SELECT CAST(y AS INT) AS year, category,
       CAST(coalesce(sum(r0), 0) AS DECIMAL(20,2)) AS previous_revenue, CAST(coalesce(sum(r1), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(r1) FILTER (u0 IS NULL), 0) AS DECIMAL(20,2)) AS new_products,
       CAST(coalesce(-sum(r0) FILTER (u1 IS NULL), 0) AS DECIMAL(20,2)) AS dropped_products,
       CAST(round(coalesce(CAST(sum(v) AS DECIMAL(38,0)), 0) * 0.00000000001, 2) AS DECIMAL(20,2)) AS volume_effect,
       CAST(round(coalesce(CAST(sum(CAST((r1 - r0) * 100 AS HUGEINT) * 1000000000 - v) AS DECIMAL(38,0)), 0) * 0.00000000001, 2) AS DECIMAL(20,2)) AS price_effect
FROM e WHERE y IN (SELECT y FROM s) AND y - 1 IN (SELECT y FROM s) GROUP BY 1, 2

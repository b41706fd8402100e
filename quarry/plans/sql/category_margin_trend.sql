-- Monthly profit margin per category, with the change from the category's previous month with sales.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed' AND order_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM ec_order_items),
p AS (SELECT DISTINCT * FROM ec_products),
a AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, p.category,
           sum(i.quantity) AS units_sold,
           sum(i.quantity * i.unit_price) AS revenue,
           sum(i.quantity * p.cost) AS cost
    FROM i JOIN o ON i.order_id = o.order_id JOIN p ON i.product_id = p.product_id
    GROUP BY 1, 2
), c AS (
    SELECT *, CAST((revenue - cost) * 100 AS HUGEINT) AS pc, CAST(revenue * 100 AS HUGEINT) AS rc FROM a
), m AS (
    SELECT month, category,
           CAST(units_sold AS BIGINT) AS units_sold,
           CAST(revenue AS DECIMAL(20,2)) AS revenue,
           CAST(cost AS DECIMAL(20,2)) AS cost,
           CAST(revenue - cost AS DECIMAL(20,2)) AS profit,
           CAST(CAST(sign(pc) * sign(rc) * ((2 * abs(pc) * 10000 + abs(rc)) // (2 * abs(nullif(rc, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS profit_margin
    FROM c
)
SELECT *,
       lag(profit_margin) OVER (PARTITION BY category ORDER BY month) AS previous_margin,
       CAST(profit_margin - lag(profit_margin) OVER (PARTITION BY category ORDER BY month) AS DECIMAL(18,2)) AS margin_change
FROM m

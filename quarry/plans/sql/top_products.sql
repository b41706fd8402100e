-- Ten products with the highest line revenue in completed orders.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
i AS (SELECT DISTINCT * FROM ec_order_items),
p AS (SELECT DISTINCT * FROM ec_products),
l AS (
    SELECT p.product_id, p.product_name, p.category, i.quantity, i.unit_price, p.cost
    FROM i JOIN o ON i.order_id = o.order_id JOIN p ON i.product_id = p.product_id
), a AS (
    SELECT product_id, product_name, category,
           sum(quantity) AS units_sold,
           sum(quantity * unit_price) AS total_revenue,
           sum(quantity * (unit_price - cost)) AS profit
    FROM l GROUP BY product_id, product_name, category
), c AS (SELECT *, CAST(profit * 100 AS HUGEINT) AS pc, CAST(total_revenue * 100 AS HUGEINT) AS rc FROM a)
SELECT product_name, category,
       CAST(units_sold AS BIGINT) AS units_sold,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(profit AS DECIMAL(20,2)) AS profit,
       CAST(CAST(sign(pc) * sign(rc) * ((2 * abs(pc) * 10000 + abs(rc)) // (2 * abs(nullif(rc, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS profit_margin_percent
FROM c ORDER BY total_revenue DESC NULLS LAST, product_id LIMIT 10

-- Products sold, units, line revenue and profit per supplier in completed orders.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
i AS (SELECT DISTINCT * FROM ec_order_items)
SELECT p.supplier_id, CAST(count(DISTINCT p.product_id) AS BIGINT) AS product_count,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(i.quantity * (i.unit_price - p.cost)) AS DECIMAL(20,2)) AS profit
FROM i JOIN o ON i.order_id = o.order_id JOIN ec_products p ON i.product_id = p.product_id
GROUP BY p.supplier_id

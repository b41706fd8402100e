-- Orders, units and line revenue of completed orders per month and category.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
i AS (SELECT DISTINCT * FROM ec_order_items)
SELECT strftime(o.order_date, '%Y-%m') AS month, p.category,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(20,2)) AS revenue
FROM i JOIN o ON i.order_id = o.order_id JOIN ec_products p ON i.product_id = p.product_id
GROUP BY 1, 2

-- Five highest-revenue products per category in completed orders.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
i AS (SELECT DISTINCT * FROM ec_order_items),
a AS (SELECT p.category, p.product_id, p.product_name, sum(i.quantity * i.unit_price) AS revenue
      FROM i JOIN o ON i.order_id = o.order_id JOIN ec_products p ON i.product_id = p.product_id
      GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rk FROM a)
SELECT category, product_id, product_name, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(rk AS INTEGER) AS rank_in_category
FROM r WHERE rk <= 5

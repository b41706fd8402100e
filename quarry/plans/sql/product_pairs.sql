-- Pairs of products together in at least 20 completed orders.
WITH o AS (SELECT DISTINCT order_id FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
c AS (SELECT DISTINCT i.order_id, i.product_id FROM ec_order_items i JOIN o ON i.order_id = o.order_id),
n AS (SELECT product_id, count(*) AS k FROM c GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS t
      FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, CAST(p.t AS BIGINT) AS orders_together, CAST(na.k AS BIGINT) AS orders_a, CAST(nb.k AS BIGINT) AS orders_b
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b

-- An order's amount without shipping, in cents, divided over its lines by largest remainder.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date,
                  CAST((total_amount - coalesce(shipping_cost, 0)) * 100 AS HUGEINT) AS a
           FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
i AS (SELECT DISTINCT * FROM ec_order_items),
w AS (SELECT o.*, i.order_item_id, i.product_id, i.quantity,
             CAST(greatest(coalesce(quantity * unit_price, 0), 0) * 100 AS HUGEINT) AS v FROM o LEFT JOIN i USING (order_id)),
t AS (SELECT *, CASE WHEN sum(v) OVER (PARTITION BY order_id) > 0 THEN v ELSE 1 END AS x FROM w),
s AS (SELECT *, CAST(sum(x) OVER (PARTITION BY order_id) AS HUGEINT) AS z FROM t),
m AS (SELECT *, ((a * x) % z + z) % z AS lost FROM s),
q AS (SELECT *, (a * x - lost) // z AS share FROM m),
r AS (SELECT *, a - sum(share) OVER (PARTITION BY order_id) AS spare,
             row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, order_item_id) AS k FROM q),
n AS (SELECT *, CAST(CAST(share + CASE WHEN k <= spare THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS net FROM r)
SELECT order_id, order_item_id, customer_id, order_date, n.product_id, net AS net_amount,
       CAST(net - quantity * cost AS DECIMAL(20,2)) AS profit
FROM n LEFT JOIN (SELECT DISTINCT product_id, cost FROM ec_products) p ON p.product_id = n.product_id

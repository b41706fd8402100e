-- Products per month of their first completed sale, with units and line revenue of their first three months.
WITH o AS (
    SELECT DISTINCT order_id, order_date FROM ec_orders
    WHERE lower(rtrim(status)) = 'completed' AND order_date IS NOT NULL
),
i AS (SELECT DISTINCT * FROM ec_order_items WHERE product_id IS NOT NULL),
l AS (
    SELECT i.product_id, o.order_date, year(o.order_date) * 12 + month(o.order_date) - 1 AS idx,
           i.quantity, i.quantity * i.unit_price AS value
    FROM i JOIN o ON i.order_id = o.order_id
),
f AS (SELECT product_id, min(order_date) AS d, min(idx) AS k FROM l GROUP BY product_id),
p AS (
    SELECT f.product_id, strftime(f.d, '%Y-%m') AS launch_month, sum(l.quantity) AS u, sum(l.value) AS v
    FROM l JOIN f ON l.product_id = f.product_id
    WHERE l.idx < f.k + 3
    GROUP BY f.product_id, f.d
),
a AS (
    SELECT launch_month, count(*) AS n, sum(u) AS u, sum(v) AS v, CAST(sum(v) * 100 AS HUGEINT) AS vc
    FROM p GROUP BY launch_month
)
SELECT launch_month, CAST(n AS BIGINT) AS products_launched, CAST(u AS BIGINT) AS launch_units,
       CAST(v AS DECIMAL(20,2)) AS launch_revenue,
       CAST(CAST(sign(vc) * ((2 * abs(vc) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_per_product
FROM a

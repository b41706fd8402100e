-- Shipping cost as a percent of completed order value per month and customer country.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL),
c AS (SELECT DISTINCT customer_id, country FROM ec_customers),
a AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, c.country,
           count(*) AS n, sum(o.total_amount) AS v, sum(o.shipping_cost) AS s,
           sum(CASE WHEN o.total_amount IS NOT NULL AND o.shipping_cost IS NOT NULL THEN o.total_amount END) AS vk,
           sum(CASE WHEN o.total_amount IS NOT NULL AND o.shipping_cost IS NOT NULL THEN o.shipping_cost END) AS sk
    FROM o JOIN c ON o.customer_id = c.customer_id
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(sk * 100 AS HUGEINT) AS sc, CAST(vk * 100 AS HUGEINT) AS vc FROM a
)
SELECT month, country,
       CAST(n AS BIGINT) AS orders,
       CAST(v AS DECIMAL(20,2)) AS order_value,
       CAST(s AS DECIMAL(20,2)) AS shipping_cost,
       CAST(CAST(sign(sc) * sign(vc) * ((2 * abs(sc) * 10000 + abs(vc)) // (2 * abs(nullif(vc, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS shipping_share
FROM r

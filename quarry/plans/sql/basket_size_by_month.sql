-- Mean lines and units per completed order with lines, per month.
WITH o AS (SELECT DISTINCT order_id, order_date FROM ec_orders WHERE lower(rtrim(status)) = 'completed' AND order_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM ec_order_items),
p AS (SELECT i.order_id, count(*) AS lines, sum(i.quantity) AS units FROM i GROUP BY i.order_id),
m AS (SELECT strftime(o.order_date, '%Y-%m') AS month, count(*) AS n, sum(p.lines) AS l, sum(p.units) AS u
      FROM o JOIN p ON o.order_id = p.order_id GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS orders,
       CAST(CAST((2 * l * 1000000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS lines_per_order,
       CAST(CAST(sign(u) * ((2 * abs(u) * 1000000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS units_per_order
FROM m

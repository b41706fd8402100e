-- List price against the unit-weighted mean price charged, per product sold.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
i AS (SELECT DISTINCT * FROM ec_order_items WHERE quantity > 0 AND unit_price IS NOT NULL),
a AS (SELECT p.product_id, p.price AS list_price, sum(i.quantity) AS units,
             CAST(sum(i.quantity * i.unit_price) * 100 AS HUGEINT) AS v
      FROM i JOIN o ON i.order_id = o.order_id JOIN ec_products p ON i.product_id = p.product_id GROUP BY 1, 2),
r AS (SELECT *, (2 * v * 10000 + units) // (2 * units) AS micro FROM a),
d AS (SELECT *, CAST(list_price * 1000000 AS HUGEINT) - micro AS gap, CAST(list_price * 1000000 AS HUGEINT) AS lp FROM r)
SELECT product_id, list_price, CAST(units AS BIGINT) AS units,
       CAST(CAST(micro AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS realized_price,
       CAST(CAST(sign(gap) * sign(lp) * ((2 * abs(gap) * 10000 + abs(lp)) // (2 * abs(nullif(lp, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS discount_pct
FROM d

-- Orders whose total is missing, has no lines, or differs from line value plus shipping.
WITH o AS (SELECT DISTINCT * FROM ec_orders),
i AS (SELECT DISTINCT * FROM ec_order_items),
l AS (SELECT order_id, count(*) AS n, sum(quantity * unit_price) AS v FROM i GROUP BY order_id),
j AS (
    SELECT o.order_id, coalesce(l.n, 0) AS line_count, CAST(coalesce(l.v, 0) AS DECIMAL(20,2)) AS line_value,
           o.total_amount, o.shipping_cost
    FROM o LEFT JOIN l ON o.order_id = l.order_id
), k AS (SELECT *, CAST(line_value + coalesce(shipping_cost, 0) AS DECIMAL(20,2)) AS expected_total FROM j)
SELECT order_id, CAST(line_count AS BIGINT) AS line_count, line_value, expected_total, total_amount,
       CAST(total_amount - expected_total AS DECIMAL(20,2)) AS difference
FROM k WHERE total_amount IS NULL OR total_amount <> expected_total OR line_count = 0

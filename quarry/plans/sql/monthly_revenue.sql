-- Completed orders per yyyy-MM month with the change from the previous month that has sales.
WITH o AS (SELECT DISTINCT * FROM ec_orders),
m AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
           sum(total_amount) AS revenue, count(total_amount) AS n
    FROM o WHERE lower(rtrim(status)) = 'completed' GROUP BY 1
), c AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS cents FROM m)
SELECT month,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + 100 * n) // (200 * nullif(n, 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_order_value,
       CAST(revenue - lag(revenue) OVER (ORDER BY month NULLS FIRST) AS DECIMAL(20,2)) AS revenue_growth
FROM c ORDER BY month NULLS FIRST

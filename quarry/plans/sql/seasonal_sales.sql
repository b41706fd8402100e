-- Completed orders per month of the year, all years pooled.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
m AS (
    SELECT CAST(month(order_date) AS INTEGER) AS month, strftime(order_date, '%B') AS month_name,
           count(*) AS total_orders, sum(total_amount) AS revenue, count(total_amount) AS n,
           CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
    FROM o GROUP BY 1, 2
)
SELECT month, month_name,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + 100 * n) // (200 * nullif(n, 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_order_value
FROM m

-- Monthly completed revenue at 2 decimals, growth amount and growth percent label.
WITH o AS (SELECT DISTINCT * FROM ec_orders),
m AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
           sum(total_amount) AS revenue, count(total_amount) AS n
    FROM o WHERE lower(rtrim(status)) = 'completed' GROUP BY 1
), c AS (
    SELECT *, CAST(revenue * 100 AS HUGEINT) AS cents,
           CAST(lag(revenue) OVER (ORDER BY month NULLS FIRST) * 100 AS HUGEINT) AS prev_cents,
           lag(revenue) OVER (ORDER BY month NULLS FIRST) AS prev
    FROM m
), g AS (
    SELECT *, cents - prev_cents AS d FROM c
)
SELECT month,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 100 + 100 * n) // (200 * nullif(n, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
       CAST(revenue - prev AS DECIMAL(20,2)) AS revenue_growth,
       CAST(CAST(CAST(sign(d) * sign(prev_cents) * ((2 * abs(d) * 10000 + abs(prev_cents)) // (2 * abs(nullif(prev_cents, 0)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' AS revenue_growth_pct
FROM g ORDER BY month NULLS FIRST

-- Completed orders per customer state and country.
WITH c AS (SELECT DISTINCT * FROM ec_customers),
o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
a AS (
    SELECT c.state, c.country, count(DISTINCT c.customer_id) AS customer_count, count(*) AS total_orders,
           sum(o.total_amount) AS revenue, count(o.total_amount) AS n,
           CAST(sum(o.total_amount) * 100 AS HUGEINT) AS cents
    FROM o JOIN c ON o.customer_id = c.customer_id
    GROUP BY c.state, c.country
)
SELECT state, country,
       CAST(customer_count AS BIGINT) AS customer_count,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + 100 * n) // (200 * nullif(n, 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_order_value,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + 100 * customer_count) // (200 * customer_count)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS revenue_per_customer
FROM a

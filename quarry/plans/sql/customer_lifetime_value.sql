-- Every customer's completed orders, lifetime value, mean order, age in days and segment.
WITH c AS (SELECT DISTINCT customer_id, first_name, last_name, registration_date FROM ec_customers),
o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL),
a AS (
    SELECT customer_id, count(*) AS n_orders, sum(total_amount) AS ltv, count(total_amount) AS n
    FROM o GROUP BY customer_id
), j AS (
    SELECT c.*, coalesce(a.n_orders, 0) AS total_orders, a.ltv, a.n, CAST(a.ltv * 100 AS HUGEINT) AS cents
    FROM c LEFT JOIN a ON c.customer_id = a.customer_id
)
SELECT customer_id,
       first_name || ' ' || last_name AS customer_name,
       registration_date,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(ltv AS DECIMAL(20,2)) AS lifetime_value,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + 100 * n) // (200 * nullif(n, 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_order_value,
       CAST(date_diff('day', registration_date, DATE '2025-01-01') AS INTEGER) AS days_since_registration,
       CASE WHEN total_orders >= 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'Loyal'
            WHEN total_orders >= 2 THEN 'Regular' ELSE 'New' END AS customer_segment
FROM j

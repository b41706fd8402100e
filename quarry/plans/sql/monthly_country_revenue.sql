-- Buyers, orders and revenue per month and customer country.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
c AS (SELECT DISTINCT * FROM ec_customers)
SELECT strftime(o.order_date, '%Y-%m') AS month, c.country,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS buyers,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY 1, 2

-- Orders and order value per month and normalised status.
WITH o AS (SELECT DISTINCT * FROM ec_orders)
SELECT strftime(order_date, '%Y-%m') AS month, lower(rtrim(status)) AS status_norm,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS order_value
FROM o GROUP BY 1, 2

-- Monthly completed revenue from customers' first orders and from repeat orders.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM ec_orders
           WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1 AS first FROM o)
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(count(*) FILTER (WHERE first) AS BIGINT) AS new_orders,
       CAST(sum(total_amount) FILTER (WHERE first) AS DECIMAL(20,2)) AS new_revenue,
       CAST(count(*) FILTER (WHERE NOT first) AS BIGINT) AS repeat_orders,
       CAST(sum(total_amount) FILTER (WHERE NOT first) AS DECIMAL(20,2)) AS repeat_revenue
FROM r GROUP BY 1

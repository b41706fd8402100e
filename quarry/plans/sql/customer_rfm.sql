-- Recency, frequency and monetary value per customer id with completed orders.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL)
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(total_amount) AS DECIMAL(20,2)) AS monetary
FROM o GROUP BY customer_id

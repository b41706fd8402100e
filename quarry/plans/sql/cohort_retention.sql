-- Customers per first-order month and how many order in each later month.
WITH o AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM ec_orders
           WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM o GROUP BY customer_id),
a AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, o.m) AS INTEGER) AS month_offset, count(*) AS active
      FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.month_offset, CAST(s.size AS BIGINT) AS cohort_size,
       CAST(a.active AS BIGINT) AS active_customers
FROM a JOIN s ON a.cohort = s.cohort

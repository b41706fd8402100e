-- Monthly revenue, running total and the same month a year earlier.
WITH o AS (SELECT DISTINCT * FROM ec_orders WHERE lower(rtrim(status)) = 'completed' AND order_date IS NOT NULL),
m AS (SELECT date_trunc('month', order_date) AS d, sum(total_amount) AS revenue FROM o GROUP BY 1)
SELECT strftime(m.d, '%Y-%m') AS month, CAST(m.revenue AS DECIMAL(20,2)) AS revenue,
       CAST(sum(m.revenue) OVER (ORDER BY m.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue,
       CAST(p.revenue AS DECIMAL(20,2)) AS revenue_prior_year
FROM m LEFT JOIN m p ON p.d = m.d - INTERVAL 12 MONTH

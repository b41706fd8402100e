-- Customers whose days since their last completed order exceed three times their mean gap between orders.
-- The gaps are summed one by one here, independently of the report's (last - first) shortcut.
WITH o AS (
    SELECT DISTINCT * FROM ec_orders
    WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND order_date <= DATE '2025-01-01'
), g AS (
    SELECT customer_id, order_date,
           date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id), order_date) AS gap
    FROM o
), a AS (
    SELECT customer_id, count(*) AS n, min(order_date) AS f, max(order_date) AS l, sum(gap) AS gaps
    FROM g GROUP BY customer_id
)
SELECT customer_id,
       CAST(n AS BIGINT) AS order_count,
       f AS first_order_date,
       l AS last_order_date,
       CAST(CAST((2 * gaps * 100 + (n - 1)) // (2 * (n - 1)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS mean_gap_days,
       CAST(date_diff('day', l, DATE '2025-01-01') AS INTEGER) AS days_since_last_order,
       CAST(date_diff('day', l, DATE '2025-01-01') AS DOUBLE) > 3.0 * gaps / (n - 1) AS churned
FROM a WHERE gaps > 0

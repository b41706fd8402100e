-- Customers reaching each of their first five completed orders, with the truncated mean gap.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM ec_orders WHERE lower(rtrim(status)) = 'completed'),
n AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id) AS order_number,
           date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id), order_date) AS gap
    FROM o
)
SELECT CAST(order_number AS INTEGER) AS order_number,
       CAST(count(*) AS BIGINT) AS customer_count,
       CAST(CASE WHEN count(gap) = 0 THEN NULL
                 ELSE sign(sum(gap)) * (abs(sum(gap)) // count(gap)) END AS INTEGER) AS avg_days_between_orders
FROM n WHERE order_number <= 5 GROUP BY order_number

-- Customers per order-count segment.
WITH c AS (SELECT DISTINCT customer_id FROM ec_customers),
o AS (SELECT DISTINCT order_id, customer_id FROM ec_orders WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL),
a AS (SELECT customer_id, count(*) AS n FROM o GROUP BY customer_id),
s AS (
    SELECT CASE WHEN coalesce(a.n, 0) >= 10 THEN 'VIP' WHEN coalesce(a.n, 0) >= 5 THEN 'Loyal'
                WHEN coalesce(a.n, 0) >= 2 THEN 'Regular' ELSE 'New' END AS customer_segment
    FROM c LEFT JOIN a ON c.customer_id = a.customer_id
)
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count FROM s GROUP BY 1

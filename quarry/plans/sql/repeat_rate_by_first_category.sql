-- Per category of a customer's first completed order: buyers, and those whose second order came within 90 days.
WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_date FROM ec_orders
    WHERE lower(rtrim(status)) = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND order_date <= DATE '2025-01-01'
), n AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn FROM o
), f AS (
    SELECT a.customer_id, a.order_id,
           coalesce(date_diff('day', a.order_date, b.order_date) <= 90, false) AS repeated
    FROM n a LEFT JOIN n b ON b.customer_id = a.customer_id AND b.rn = 2
    WHERE a.rn = 1 AND date_diff('day', a.order_date, DATE '2025-01-01') >= 90
), c AS (
    SELECT DISTINCT f.customer_id, p.category, f.repeated
    FROM f JOIN ec_order_items i ON i.order_id = f.order_id JOIN ec_products p ON p.product_id = i.product_id
)
SELECT category, CAST(count(*) AS BIGINT) AS first_buyers,
       CAST(count(*) FILTER (WHERE repeated) AS BIGINT) AS repeat_buyers,
       CAST(CAST((2 * count(*) FILTER (WHERE repeated) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS repeat_rate
FROM c GROUP BY category

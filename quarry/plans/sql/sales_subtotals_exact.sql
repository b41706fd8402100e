-- As the report, with exact numbers of buyers.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM ec_orders WHERE lower(rtrim(status, ' ')) = 'completed'),
i AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM ec_order_items),
c AS (SELECT customer_id, min(country) AS country FROM ec_customers GROUP BY customer_id),
p AS (SELECT DISTINCT product_id, category FROM ec_products),
l AS (SELECT strftime(o.order_date, '%Y-%m') AS month, c.country, p.category, o.customer_id,
             i.quantity * i.unit_price AS amount
      FROM i JOIN o ON i.order_id = o.order_id JOIN p ON i.product_id = p.product_id
      LEFT JOIN c ON o.customer_id = c.customer_id)
SELECT month, country, category, grouping(month) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT customer_id) AS buyers
FROM l GROUP BY CUBE (month, country, category)

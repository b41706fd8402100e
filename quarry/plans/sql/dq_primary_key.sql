-- Key values that are NULL or occur in two or more rows, per table.
SELECT 'ec_customers' AS table_name, CAST(customer_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM ec_customers GROUP BY customer_id HAVING count(*) >= 2 OR customer_id IS NULL
UNION ALL SELECT 'ec_products' AS table_name, CAST(product_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM ec_products GROUP BY product_id HAVING count(*) >= 2 OR product_id IS NULL
UNION ALL SELECT 'ec_orders' AS table_name, CAST(order_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM ec_orders GROUP BY order_id HAVING count(*) >= 2 OR order_id IS NULL
UNION ALL SELECT 'ec_order_items' AS table_name, CAST(order_item_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM ec_order_items GROUP BY order_item_id HAVING count(*) >= 2 OR order_item_id IS NULL
UNION ALL SELECT 'hr_departments' AS table_name, CAST(dept_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM hr_departments GROUP BY dept_id HAVING count(*) >= 2 OR dept_id IS NULL
UNION ALL SELECT 'hr_employees' AS table_name, CAST(employee_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM hr_employees GROUP BY employee_id HAVING count(*) >= 2 OR employee_id IS NULL
UNION ALL SELECT 'hr_performance_reviews' AS table_name, CAST(review_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM hr_performance_reviews GROUP BY review_id HAVING count(*) >= 2 OR review_id IS NULL
UNION ALL SELECT 'hr_training_programs' AS table_name, CAST(program_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM hr_training_programs GROUP BY program_id HAVING count(*) >= 2 OR program_id IS NULL
UNION ALL SELECT 'hr_employee_training' AS table_name, CAST(training_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM hr_employee_training GROUP BY training_id HAVING count(*) >= 2 OR training_id IS NULL

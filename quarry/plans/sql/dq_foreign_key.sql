-- Non-NULL reference values without a parent row, for the nine declared references.
SELECT 'ec_orders' AS child_table, 'customer_id' AS child_column, 'ec_customers' AS parent_table, CAST(customer_id AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM ec_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM ec_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'ec_order_items', 'order_id', 'ec_orders', order_id, count(*) FROM ec_order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ec_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'ec_order_items', 'product_id', 'ec_products', product_id, count(*) FROM ec_order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM ec_products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'hr_employees', 'dept_id', 'hr_departments', dept_id, count(*) FROM hr_employees
WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM hr_departments WHERE dept_id IS NOT NULL) GROUP BY dept_id
UNION ALL SELECT 'hr_employees', 'manager_id', 'hr_employees', manager_id, count(*) FROM hr_employees
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM hr_employees WHERE employee_id IS NOT NULL) GROUP BY manager_id
UNION ALL SELECT 'hr_performance_reviews', 'employee_id', 'hr_employees', employee_id, count(*) FROM hr_performance_reviews
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM hr_employees WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL SELECT 'hr_performance_reviews', 'reviewer_id', 'hr_employees', reviewer_id, count(*) FROM hr_performance_reviews
WHERE reviewer_id IS NOT NULL AND reviewer_id NOT IN (SELECT employee_id FROM hr_employees WHERE employee_id IS NOT NULL) GROUP BY reviewer_id
UNION ALL SELECT 'hr_employee_training', 'employee_id', 'hr_employees', employee_id, count(*) FROM hr_employee_training
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM hr_employees WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL SELECT 'hr_employee_training', 'program_id', 'hr_training_programs', program_id, count(*) FROM hr_employee_training
WHERE program_id IS NOT NULL AND program_id NOT IN (SELECT program_id FROM hr_training_programs WHERE program_id IS NOT NULL) GROUP BY program_id

-- Text longer than its declared length and scores outside 1 to 5, per table, column and rule.
SELECT * FROM (
SELECT 'ec_customers' AS table_name, 'first_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(first_name) > 50) AS BIGINT) AS violations FROM ec_customers
UNION ALL SELECT 'ec_customers' AS table_name, 'last_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(last_name) > 50) AS BIGINT) AS violations FROM ec_customers
UNION ALL SELECT 'ec_customers' AS table_name, 'email' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(email) > 100) AS BIGINT) AS violations FROM ec_customers
UNION ALL SELECT 'ec_customers' AS table_name, 'city' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(city) > 50) AS BIGINT) AS violations FROM ec_customers
UNION ALL SELECT 'ec_customers' AS table_name, 'state' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(state) > 50) AS BIGINT) AS violations FROM ec_customers
UNION ALL SELECT 'ec_customers' AS table_name, 'country' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(country) > 50) AS BIGINT) AS violations FROM ec_customers
UNION ALL SELECT 'ec_products' AS table_name, 'product_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(product_name) > 100) AS BIGINT) AS violations FROM ec_products
UNION ALL SELECT 'ec_products' AS table_name, 'category' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(category) > 50) AS BIGINT) AS violations FROM ec_products
UNION ALL SELECT 'ec_products' AS table_name, 'subcategory' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(subcategory) > 50) AS BIGINT) AS violations FROM ec_products
UNION ALL SELECT 'ec_orders' AS table_name, 'status' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) AS violations FROM ec_orders
UNION ALL SELECT 'hr_departments' AS table_name, 'dept_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(dept_name) > 50) AS BIGINT) AS violations FROM hr_departments
UNION ALL SELECT 'hr_departments' AS table_name, 'location' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(location) > 50) AS BIGINT) AS violations FROM hr_departments
UNION ALL SELECT 'hr_employees' AS table_name, 'first_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(first_name) > 50) AS BIGINT) AS violations FROM hr_employees
UNION ALL SELECT 'hr_employees' AS table_name, 'last_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(last_name) > 50) AS BIGINT) AS violations FROM hr_employees
UNION ALL SELECT 'hr_employees' AS table_name, 'email' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(email) > 100) AS BIGINT) AS violations FROM hr_employees
UNION ALL SELECT 'hr_employees' AS table_name, 'job_title' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(job_title) > 100) AS BIGINT) AS violations FROM hr_employees
UNION ALL SELECT 'hr_employees' AS table_name, 'status' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) AS violations FROM hr_employees
UNION ALL SELECT 'hr_training_programs' AS table_name, 'program_name' AS column_name, 'max_length' AS rule, CAST(count(*) FILTER (WHERE length(program_name) > 100) AS BIGINT) AS violations FROM hr_training_programs
UNION ALL SELECT 'hr_performance_reviews', 'performance_score', 'range', count(*) FILTER (WHERE performance_score < 1 OR performance_score > 5) FROM hr_performance_reviews
) WHERE violations > 0

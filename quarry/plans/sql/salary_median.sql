-- Median salary of active staff per department name.
WITH e AS (SELECT DISTINCT * FROM hr_employees WHERE lower(rtrim(status)) = 'active'),
j AS (SELECT d.dept_name, e.salary FROM e JOIN hr_departments d ON e.dept_id = d.dept_id)
SELECT dept_name, CAST(count(*) AS BIGINT) AS employee_count,
       quantile_cont(CAST(salary AS DOUBLE), 0.5) AS median_salary
FROM j GROUP BY dept_name

-- Hires and mean stored salary per hire year, hire month and department name.
WITH e AS (SELECT DISTINCT * FROM hr_employees),
j AS (SELECT CAST(year(e.hire_date) AS INTEGER) AS hire_year, CAST(month(e.hire_date) AS INTEGER) AS hire_month,
             d.dept_name, e.salary FROM e JOIN hr_departments d ON e.dept_id = d.dept_id),
a AS (SELECT hire_year, hire_month, dept_name, count(*) AS n, CAST(sum(salary) * 100 AS HUGEINT) AS c, count(salary) AS k
      FROM j GROUP BY hire_year, hire_month, dept_name)
SELECT hire_year, hire_month, CAST(n AS BIGINT) AS new_hires, dept_name,
       CAST(CAST(sign(c) * ((2 * abs(c) * 100 + 100 * k) // (200 * nullif(k, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_starting_salary
FROM a

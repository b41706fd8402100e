-- Salary spread of active staff per department name.
WITH e AS (SELECT DISTINCT * FROM hr_employees WHERE lower(rtrim(status)) = 'active'),
j AS (SELECT d.dept_name, e.salary FROM e JOIN hr_departments d ON e.dept_id = d.dept_id),
a AS (
    SELECT dept_name, count(*) AS n, min(salary) AS mn, max(salary) AS mx,
           CAST(sum(salary) * 100 AS HUGEINT) AS cents, count(salary) AS k, stddev_samp(salary) AS sd
    FROM j GROUP BY dept_name
)
SELECT dept_name, CAST(n AS BIGINT) AS employee_count,
       CAST(mn AS DECIMAL(10,2)) AS min_salary, CAST(mx AS DECIMAL(10,2)) AS max_salary,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 100 + 100 * k) // (200 * nullif(k, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_salary,
       round(sd, 2) AS salary_std_dev
FROM a

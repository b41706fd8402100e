-- Training attempts, people trained, passes and pass rate per department id.
WITH t AS (SELECT DISTINCT * FROM hr_employee_training),
e AS (SELECT DISTINCT employee_id, dept_id FROM hr_employees),
a AS (SELECT e.dept_id, count(*) AS n, count(DISTINCT t.employee_id) AS k, count(*) FILTER (WHERE t.passed) AS p
      FROM t JOIN e ON t.employee_id = e.employee_id GROUP BY e.dept_id)
SELECT dept_id, CAST(n AS BIGINT) AS attempts, CAST(k AS BIGINT) AS employees_trained, CAST(p AS BIGINT) AS passes,
       CAST(CAST((2 * p * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS pass_rate
FROM a

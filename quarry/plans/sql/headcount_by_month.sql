-- Employees on the payroll at each month end 2019-01 .. 2024-12, per department id.
WITH e AS (SELECT DISTINCT employee_id, dept_id, hire_date, termination_date FROM hr_employees WHERE hire_date IS NOT NULL),
m AS (SELECT last_day(d) AS d FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d))
SELECT strftime(m.d, '%Y-%m') AS month, e.dept_id, CAST(count(*) AS BIGINT) AS headcount
FROM m JOIN e ON e.hire_date <= m.d
 AND (e.termination_date IS NULL OR e.termination_date = DATE '1900-01-01' OR e.termination_date > m.d)
GROUP BY 1, 2

-- Staff at each month end 2019-01 .. 2024-12 by the department and salary that the job history gives for that day.
WITH e AS (SELECT DISTINCT employee_id, dept_id, hire_date, termination_date FROM hr_employees WHERE hire_date IS NOT NULL),
h AS (SELECT DISTINCT * FROM hr_job_history),
m AS (SELECT last_day(d) AS d FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
s AS (SELECT m.d, e.employee_id, row_number() OVER () AS id FROM m JOIN e ON e.hire_date <= m.d
      AND (e.termination_date IS NULL OR e.termination_date = DATE '1900-01-01' OR e.termination_date > m.d)),
v AS (SELECT s.id, s.d,
             arg_max(h.dept_id, (h.effective_date, h.change_id)) FILTER (WHERE h.dept_id IS NOT NULL) AS dept_id,
             arg_max(h.salary, (h.effective_date, h.change_id)) FILTER (WHERE h.salary IS NOT NULL) AS salary
      FROM s LEFT JOIN h ON h.employee_id = s.employee_id AND h.effective_date <= s.d GROUP BY s.id, s.d)
SELECT strftime(d, '%Y-%m') AS month, dept_id, count(*) AS headcount, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary
FROM v GROUP BY 1, 2

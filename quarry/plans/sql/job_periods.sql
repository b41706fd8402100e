-- Periods with unchanged title, department, manager and salary, from records that hold only what changed.
WITH h AS (SELECT DISTINCT * FROM hr_job_history),
days AS (SELECT DISTINCT employee_id, effective_date AS d FROM h),
v AS (SELECT employee_id, d,
        (SELECT arg_max(job_title, (effective_date, change_id)) FROM h
         WHERE h.employee_id = days.employee_id AND effective_date <= d AND job_title IS NOT NULL) AS job_title,
        (SELECT arg_max(dept_id, (effective_date, change_id)) FROM h
         WHERE h.employee_id = days.employee_id AND effective_date <= d AND dept_id IS NOT NULL) AS dept_id,
        (SELECT arg_max(manager_id, (effective_date, change_id)) FROM h
         WHERE h.employee_id = days.employee_id AND effective_date <= d AND manager_id IS NOT NULL) AS manager_id,
        (SELECT arg_max(salary, (effective_date, change_id)) FROM h
         WHERE h.employee_id = days.employee_id AND effective_date <= d AND salary IS NOT NULL) AS salary
      FROM days),
n AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY d) AS k FROM v),
s AS (SELECT b.* FROM n b LEFT JOIN n a ON a.employee_id = b.employee_id AND a.k = b.k - 1
      WHERE a.k IS NULL OR a.job_title IS DISTINCT FROM b.job_title OR a.dept_id IS DISTINCT FROM b.dept_id
         OR a.manager_id IS DISTINCT FROM b.manager_id OR a.salary IS DISTINCT FROM b.salary)
SELECT employee_id, d AS valid_from, lead(d) OVER (PARTITION BY employee_id ORDER BY d) - 1 AS valid_to,
       job_title, dept_id, manager_id, salary FROM s

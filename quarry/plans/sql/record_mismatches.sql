-- Values of the employee table that differ from the last ones recorded in the job history.
WITH e AS (SELECT DISTINCT employee_id, job_title, dept_id, manager_id, salary FROM hr_employees),
h AS (SELECT employee_id,
        arg_max(job_title, (effective_date, change_id)) FILTER (WHERE job_title IS NOT NULL) AS job_title,
        arg_max(dept_id, (effective_date, change_id)) FILTER (WHERE dept_id IS NOT NULL) AS dept_id,
        arg_max(manager_id, (effective_date, change_id)) FILTER (WHERE manager_id IS NOT NULL) AS manager_id,
        arg_max(salary, (effective_date, change_id)) FILTER (WHERE salary IS NOT NULL) AS salary
      FROM hr_job_history GROUP BY employee_id),
c AS (
  SELECT e.employee_id, 'job_title' AS column_name, e.job_title AS current_value, h.job_title AS recorded_value,
         lower(rtrim(e.job_title)) = lower(rtrim(h.job_title)) AS same FROM e JOIN h USING (employee_id)
  UNION SELECT e.employee_id, 'dept_id', CAST(e.dept_id AS VARCHAR), CAST(h.dept_id AS VARCHAR), e.dept_id = h.dept_id
        FROM e JOIN h USING (employee_id)
  UNION SELECT e.employee_id, 'manager_id', CAST(e.manager_id AS VARCHAR), CAST(h.manager_id AS VARCHAR),
               e.manager_id = h.manager_id FROM e JOIN h USING (employee_id)
  UNION SELECT e.employee_id, 'salary', CAST(e.salary AS VARCHAR), CAST(h.salary AS VARCHAR), e.salary = h.salary
        FROM e JOIN h USING (employee_id))
SELECT employee_id, column_name, current_value, recorded_value FROM c
WHERE recorded_value IS NOT NULL AND same IS DISTINCT FROM TRUE

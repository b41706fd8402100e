-- Every employee row with the placeholder termination date 1900-01-01 turned into NULL.
SELECT employee_id, first_name, last_name, email, hire_date, job_title, dept_id, salary, manager_id, status,
       CASE WHEN termination_date = DATE '1900-01-01' THEN NULL ELSE termination_date END AS termination_date
FROM hr_employees

-- Exact median salary of active staff per department name and length-of-service bracket,
-- with the median of the department's next shorter bracket that has staff.
WITH e AS (
    SELECT DISTINCT * FROM hr_employees WHERE lower(rtrim(status)) = 'active' AND hire_date IS NOT NULL
),
j AS (
    SELECT d.dept_name, e.salary, date_diff('day', e.hire_date, DATE '2025-01-01') AS days
    FROM e JOIN hr_departments d ON e.dept_id = d.dept_id
),
b AS (
    SELECT dept_name, salary,
           CASE WHEN days < 365 THEN '< 1 year' WHEN days < 730 THEN '1-2 years' WHEN days < 1825 THEN '2-5 years'
                WHEN days < 3650 THEN '5-10 years' ELSE '10+ years' END AS tenure_bracket,
           CASE WHEN days < 365 THEN 0 WHEN days < 730 THEN 1 WHEN days < 1825 THEN 2
                WHEN days < 3650 THEN 3 ELSE 4 END AS k
    FROM j
),
m AS (
    SELECT dept_name, tenure_bracket, k, count(*) AS n, quantile_cont(CAST(salary AS DOUBLE), 0.5) AS med
    FROM b GROUP BY dept_name, tenure_bracket, k
)
SELECT dept_name, tenure_bracket, CAST(n AS BIGINT) AS employee_count, med AS median_salary,
       lag(med) OVER (PARTITION BY dept_name ORDER BY k) AS previous_bracket_median
FROM m

-- Active, reviewed staff with tenure, latest score, passed attempts and a performance category.
WITH e AS (SELECT DISTINCT * FROM hr_employees WHERE lower(rtrim(status)) = 'active'),
r AS (SELECT DISTINCT * FROM hr_performance_reviews),
l AS (SELECT * FROM r QUALIFY rank() OVER (PARTITION BY employee_id ORDER BY review_date DESC) = 1),
t AS (SELECT employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM hr_employee_training) WHERE passed GROUP BY employee_id)
SELECT e.employee_id, coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS employee_name, e.job_title, d.dept_name,
       e.hire_date, CAST(date_diff('day', e.hire_date, DATE '2025-01-01') AS INTEGER) AS days_tenure,
       l.performance_score, l.promotion_ready, CAST(t.n AS BIGINT) AS training_programs_completed,
       CASE WHEN l.performance_score >= 4.5 THEN 'Star Performer' WHEN l.performance_score >= 4.0 THEN 'High Performer'
            WHEN l.performance_score >= 3.5 THEN 'Performer' ELSE 'Needs Training' END AS performance_category
FROM e JOIN hr_departments d ON e.dept_id = d.dept_id JOIN l ON l.employee_id = e.employee_id
LEFT JOIN t ON t.employee_id = e.employee_id

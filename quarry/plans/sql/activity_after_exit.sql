-- Leavers with reviews or training attempts dated after their termination date.
WITH e AS (SELECT DISTINCT employee_id, termination_date FROM hr_employees
           WHERE termination_date IS NOT NULL AND termination_date <> DATE '1900-01-01'),
r AS (SELECT e.employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM hr_performance_reviews) x JOIN e ON x.employee_id = e.employee_id
      WHERE x.review_date > e.termination_date GROUP BY 1),
t AS (SELECT e.employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM hr_employee_training) x JOIN e ON x.employee_id = e.employee_id
      WHERE x.completion_date > e.termination_date GROUP BY 1)
SELECT e.employee_id, e.termination_date, CAST(coalesce(r.n, 0) AS BIGINT) AS reviews_after, CAST(coalesce(t.n, 0) AS BIGINT) AS attempts_after
FROM e LEFT JOIN r ON e.employee_id = r.employee_id LEFT JOIN t ON e.employee_id = t.employee_id
WHERE coalesce(r.n, 0) > 0 OR coalesce(t.n, 0) > 0

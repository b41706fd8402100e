-- Gaps in days between consecutive reviews of one employee, per department id.
WITH r AS (SELECT DISTINCT * FROM hr_performance_reviews),
e AS (SELECT DISTINCT employee_id, dept_id FROM hr_employees),
g AS (SELECT e.dept_id, date_diff('day', lag(r.review_date) OVER (PARTITION BY r.employee_id ORDER BY r.review_date, r.review_id), r.review_date) AS gap
      FROM r JOIN e ON r.employee_id = e.employee_id),
a AS (SELECT dept_id, count(gap) AS n, sum(gap) AS s, max(gap) AS mx FROM g WHERE gap IS NOT NULL GROUP BY dept_id)
SELECT dept_id, CAST(n AS BIGINT) AS gaps,
       CAST(CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS mean_gap_days,
       CAST(mx AS INTEGER) AS max_gap_days
FROM a

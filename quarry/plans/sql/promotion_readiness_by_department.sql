-- Reviews and the share marked promotion-ready per department id and review year.
WITH r AS (SELECT DISTINCT * FROM hr_performance_reviews),
e AS (SELECT DISTINCT employee_id, dept_id FROM hr_employees),
a AS (SELECT e.dept_id, CAST(year(r.review_date) AS INTEGER) AS review_year, count(*) AS n,
             count(*) FILTER (WHERE r.promotion_ready) AS k
      FROM r JOIN e ON r.employee_id = e.employee_id GROUP BY 1, 2)
SELECT dept_id, review_year, CAST(n AS BIGINT) AS reviews, CAST(k AS BIGINT) AS ready,
       CAST(CAST((2 * k * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS ready_pct
FROM a

-- Reviews followed by a promotion 1 to 365 days later, by review year and promotion-ready mark.
WITH RECURSIVE h AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date, change_id) AS k
                     FROM (SELECT DISTINCT * FROM hr_job_history)),
f AS (SELECT employee_id, k, effective_date, job_title, dept_id, manager_id, salary FROM h WHERE k = 1
      UNION ALL
      SELECT h.employee_id, h.k, h.effective_date, coalesce(h.job_title, f.job_title), coalesce(h.dept_id, f.dept_id),
             coalesce(h.manager_id, f.manager_id), coalesce(h.salary, f.salary)
      FROM f JOIN h ON h.employee_id = f.employee_id AND h.k = f.k + 1),
d AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY k) AS i FROM f
      WHERE NOT EXISTS (SELECT 1 FROM f x WHERE x.employee_id = f.employee_id AND x.k = f.k + 1
                        AND x.effective_date = f.effective_date)),
p AS (SELECT b.employee_id, b.effective_date AS day FROM d b JOIN d a ON a.employee_id = b.employee_id AND a.i = b.i - 1
      WHERE b.salary > a.salary AND lower(rtrim(a.job_title)) <> lower(rtrim(b.job_title))),
r AS (SELECT DISTINCT review_id, employee_id, review_date, promotion_ready FROM hr_performance_reviews
      WHERE review_date <= DATE '2025-01-01' - 365),
g AS (SELECT year(review_date) AS y, promotion_ready, count(*) AS n, count(*) FILTER (EXISTS (
        SELECT 1 FROM p WHERE p.employee_id = r.employee_id AND p.day - r.review_date BETWEEN 1 AND 365)) AS k
      FROM r GROUP BY 1, 2)
SELECT CAST(y AS INT) AS review_year, promotion_ready, CAST(n AS BIGINT) AS reviews, CAST(k AS BIGINT) AS promoted,
       CAST((k * 20000 + n) // (2 * n) / 100.0 AS DECIMAL(18,2)) AS promoted_pct
FROM g

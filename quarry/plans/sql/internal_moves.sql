-- Promotions, transfers and raises from one period of the job history to the next.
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
m AS (SELECT b.employee_id, b.effective_date, b.dept_id, coalesce(b.salary > a.salary, false) AS r,
             coalesce(a.dept_id <> b.dept_id, false) AS t,
             coalesce(lower(rtrim(a.job_title)) <> lower(rtrim(b.job_title)), false) AS c,
             CAST(a.salary * 100 AS HUGEINT) AS s0, CAST(b.salary * 100 AS HUGEINT) AS s1
      FROM d b JOIN d a ON a.employee_id = b.employee_id AND a.i = b.i - 1),
g AS (SELECT year(effective_date) AS y, dept_id, count(*) FILTER (r AND c) AS p, count(*) FILTER (t) AS t,
             count(*) FILTER (r) AS r, sum(s1 - s0) FILTER (r) AS u, sum(s0) FILTER (r) AS s
      FROM m WHERE r OR t GROUP BY 1, 2)
SELECT CAST(y AS INT) AS move_year, dept_id, CAST(p AS BIGINT) AS promotions, CAST(t AS BIGINT) AS transfers_in,
       CAST(r AS BIGINT) AS raises,
       CASE WHEN s > 0 THEN CAST((u * 20000 + s) // (2 * s) / 100.0 AS DECIMAL(18,2)) END AS raise_pct
FROM g

-- Each active employee's salary against the middle salary of those hired in the same year with the same title.
WITH e AS (SELECT DISTINCT employee_id, year(hire_date) AS y, job_title, lower(rtrim(job_title)) AS title, salary FROM
           (SELECT DISTINCT * FROM hr_employees) WHERE lower(rtrim(status)) = 'active' AND hire_date IS NOT NULL
            AND salary IS NOT NULL AND job_title IS NOT NULL),
r AS (SELECT *, CAST(salary * 100 AS HUGEINT) AS cents, count(*) OVER (PARTITION BY y, title) AS n,
             row_number() OVER (PARTITION BY y, title ORDER BY salary, employee_id) AS k FROM e),
m AS (SELECT y, title, sum(cents) FILTER (WHERE k = (n + 1) // 2) + sum(cents) FILTER (WHERE k = n // 2 + 1) AS twice
      FROM r GROUP BY y, title),
g AS (SELECT r.*, twice, 2 * cents - twice AS gap FROM r JOIN m USING (y, title) WHERE n > 1)
SELECT employee_id, CAST(y AS INTEGER) AS hire_year, job_title, salary, n AS peer_count,
       CAST(CAST(twice * 5 AS DECIMAL(38,0)) * 0.001 AS DECIMAL(18,3)) AS median_salary,
       CAST(CAST(sign(gap) * ((2 * abs(gap) * 10000 + twice) // (2 * nullif(twice, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS gap_pct
FROM g

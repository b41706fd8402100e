-- Each active employee's salary against the exact median salary of their job title.
WITH e AS (
    SELECT DISTINCT * FROM hr_employees WHERE lower(rtrim(status)) = 'active' AND salary IS NOT NULL
),
m AS (
    SELECT job_title, count(*) AS n, CAST(quantile_cont(CAST(salary AS DOUBLE), 0.5) AS DECIMAL(14,3)) AS med
    FROM e GROUP BY job_title
),
j AS (
    SELECT e.employee_id, e.job_title, e.salary, m.med, m.n,
           CAST(e.salary * 100 AS HUGEINT) AS sc, CAST(m.med * 1000 AS HUGEINT) AS mc
    FROM e JOIN m ON e.job_title IS NOT DISTINCT FROM m.job_title
), r AS (
    SELECT *, CAST(CAST(sign(sc) * sign(mc) * ((2 * abs(sc) * 100000 + abs(mc)) // (2 * abs(nullif(mc, 0)))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS ratio
    FROM j
)
SELECT employee_id, job_title, salary, med AS title_median, CAST(n AS BIGINT) AS title_headcount,
       ratio AS compa_ratio,
       CASE WHEN ratio IS NULL THEN NULL WHEN ratio >= 1.10 THEN 'Above Range'
            WHEN ratio >= 0.90 THEN 'Within Range' ELSE 'Below Range' END AS pay_band
FROM r

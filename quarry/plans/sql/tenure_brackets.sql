-- Employees joined to all their reviews, grouped by length of service.
WITH e AS (SELECT DISTINCT * FROM hr_employees),
r AS (SELECT DISTINCT * FROM hr_performance_reviews),
rows AS (
    SELECT e.*, r.performance_score,
           date_diff('day', e.hire_date, coalesce(e.termination_date, DATE '2025-01-01')) AS days
    FROM e LEFT JOIN r ON r.employee_id = e.employee_id
), b AS (
    SELECT *, CASE WHEN days < 365 THEN '< 1 year' WHEN days < 730 THEN '1-2 years' WHEN days < 1825 THEN '2-5 years'
                   WHEN days < 3650 THEN '5-10 years' ELSE '10+ years' END AS tenure_bracket
    FROM rows
), a AS (
    SELECT tenure_bracket, count(*) AS n,
           CAST(sum(salary) * 100 AS HUGEINT) AS sal, count(salary) AS ks,
           CAST(sum(performance_score) * 100 AS HUGEINT) AS sc, count(performance_score) AS k,
           count(CASE WHEN lower(rtrim(status)) = 'terminated' THEN 1 END) AS t
    FROM b GROUP BY tenure_bracket
)
SELECT tenure_bracket, CAST(n AS BIGINT) AS employee_count,
       CAST(CAST(sign(sal) * ((2 * abs(sal) * 100 + 100 * ks) // (200 * nullif(ks, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_salary,
       CAST(CAST(sign(sc) * ((2 * abs(sc) * 100 + 100 * k) // (200 * nullif(k, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS avg_performance,
       CAST(t AS BIGINT) AS terminated_count,
       CAST(CAST((2 * t * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS turnover_rate
FROM a

-- Length-of-service brackets with each employee counted once.
WITH e AS (SELECT DISTINCT * FROM hr_employees),
r AS (SELECT DISTINCT * FROM hr_performance_reviews),
rs AS (SELECT employee_id, sum(performance_score) AS s, count(performance_score) AS k FROM r GROUP BY employee_id),
b AS (
    SELECT e.*, rs.s, rs.k,
           CASE WHEN d < 365 THEN '< 1 year' WHEN d < 730 THEN '1-2 years' WHEN d < 1825 THEN '2-5 years'
                WHEN d < 3650 THEN '5-10 years' ELSE '10+ years' END AS tenure_bracket
    FROM (SELECT *, date_diff('day', hire_date, coalesce(termination_date, DATE '2025-01-01')) AS d FROM e) e
    LEFT JOIN rs ON rs.employee_id = e.employee_id
), a AS (
    SELECT tenure_bracket, count(*) AS n,
           CAST(sum(salary) * 100 AS HUGEINT) AS sal, count(salary) AS ks,
           CAST(sum(s) * 100 AS HUGEINT) AS sc, sum(k) AS k,
           count(CASE WHEN lower(rtrim(status)) = 'terminated' THEN 1 END) AS t
    FROM b GROUP BY tenure_bracket
)
SELECT tenure_bracket, CAST(n AS BIGINT) AS employee_count,
       CAST(CAST(sign(sal) * ((2 * abs(sal) * 100 + 100 * ks) // (200 * nullif(ks, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_salary,
       CAST(CAST(sign(sc) * ((2 * abs(sc) * 100 + 100 * k) // (200 * nullif(k, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS avg_performance,
       CAST(t AS BIGINT) AS terminated_count,
       CAST(CAST((2 * t * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS turnover_rate
FROM a

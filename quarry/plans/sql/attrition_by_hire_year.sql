-- Per hire-year cohort: hired, left and the share that left.
WITH e AS (SELECT DISTINCT * FROM hr_employees),
a AS (SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS n,
             count(*) FILTER (WHERE lower(rtrim(status)) = 'terminated') AS t FROM e GROUP BY 1)
SELECT hire_year, CAST(n AS BIGINT) AS hired, CAST(t AS BIGINT) AS terminated,
       CAST(CAST((2 * t * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS attrition_rate
FROM a

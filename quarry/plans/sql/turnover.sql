-- Every department's headcount, leavers, turnover percent label and risk level.
WITH d AS (SELECT DISTINCT * FROM hr_departments),
e AS (SELECT DISTINCT * FROM hr_employees),
a AS (
    SELECT d.dept_id, d.dept_name, count(e.employee_id) AS n,
           count(CASE WHEN lower(rtrim(e.status)) = 'terminated' THEN 1 END) AS t
    FROM d LEFT JOIN e ON e.dept_id = d.dept_id GROUP BY d.dept_id, d.dept_name
), r AS (SELECT *, CASE WHEN n = 0 THEN NULL ELSE (2 * t * 1000 + n) // (2 * n) END AS tenths FROM a)
SELECT dept_name, CAST(n AS BIGINT) AS total_employees, CAST(t AS BIGINT) AS terminated_employees,
       coalesce(CAST(CAST(CAST(tenths AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS VARCHAR), '') || '%' AS turnover_rate,
       CASE WHEN tenths > 200 THEN 'High Risk' WHEN tenths > 100 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level
FROM r

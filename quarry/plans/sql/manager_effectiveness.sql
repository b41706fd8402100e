-- Per manager over direct reports joined to all their reviews; teams of at least two rows.
WITH e AS (SELECT DISTINCT * FROM hr_employees),
r AS (SELECT DISTINCT * FROM hr_performance_reviews),
rows AS (
    SELECT m.employee_id AS manager_id, m.first_name, m.last_name, m.job_title,
           e.status, e.salary, r.performance_score
    FROM e m JOIN e ON e.manager_id = m.employee_id
    LEFT JOIN r ON r.employee_id = e.employee_id
), a AS (
    SELECT manager_id, first_name, last_name, job_title, count(*) AS n,
           CAST(sum(performance_score) * 100 AS HUGEINT) AS sc, count(performance_score) AS k,
           count(CASE WHEN lower(rtrim(status)) = 'terminated' THEN 1 END) AS t,
           sum(salary) AS payroll
    FROM rows GROUP BY manager_id, first_name, last_name, job_title
)
SELECT manager_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS manager_name, job_title,
       CAST(n AS BIGINT) AS team_size,
       CAST(CAST(sign(sc) * ((2 * abs(sc) * 100 + 100 * k) // (200 * nullif(k, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_team_performance,
       CAST(t AS BIGINT) AS team_turnover_count,
       CAST(CAST((2 * t * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS team_turnover_rate,
       CAST(payroll AS DECIMAL(20,2)) AS total_team_payroll
FROM a WHERE n >= 2

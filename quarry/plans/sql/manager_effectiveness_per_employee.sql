-- Per manager with each direct report counted once; teams of at least two people.
WITH e AS (SELECT DISTINCT * FROM hr_employees),
r AS (SELECT DISTINCT * FROM hr_performance_reviews),
rs AS (SELECT employee_id, sum(performance_score) AS s, count(performance_score) AS k FROM r GROUP BY employee_id),
a AS (
    SELECT m.employee_id AS manager_id, m.first_name, m.last_name, m.job_title, count(*) AS n,
           CAST(sum(rs.s) * 100 AS HUGEINT) AS sc, sum(rs.k) AS k,
           count(CASE WHEN lower(rtrim(e.status)) = 'terminated' THEN 1 END) AS t,
           sum(e.salary) AS payroll
    FROM e m JOIN e ON e.manager_id = m.employee_id LEFT JOIN rs ON rs.employee_id = e.employee_id
    GROUP BY m.employee_id, m.first_name, m.last_name, m.job_title
)
SELECT manager_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS manager_name, job_title,
       CAST(n AS BIGINT) AS team_size,
       CAST(CAST(sign(sc) * ((2 * abs(sc) * 100 + 100 * k) // (200 * nullif(k, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_team_performance,
       CAST(t AS BIGINT) AS team_turnover_count,
       CAST(CAST((2 * t * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS team_turnover_rate,
       CAST(payroll AS DECIMAL(20,2)) AS total_team_payroll
FROM a WHERE n >= 2

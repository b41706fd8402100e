-- Per manager: direct and total reports, span class, and the direct team's leavers and mean pay.
-- Total reports walk the hierarchy with a recursive query; UNION stops at loops.
WITH RECURSIVE e AS (SELECT DISTINCT * FROM hr_employees),
edge AS (
    SELECT c.employee_id, c.manager_id FROM e c JOIN e m ON c.manager_id = m.employee_id
    WHERE c.manager_id <> c.employee_id
),
below(manager_id, employee_id) AS (
    SELECT manager_id, employee_id FROM edge
    UNION
    SELECT b.manager_id, edge.employee_id FROM below b JOIN edge ON edge.manager_id = b.employee_id
),
tot AS (
    SELECT manager_id, count(DISTINCT employee_id) FILTER (WHERE employee_id <> manager_id) AS total_reports
    FROM below GROUP BY manager_id
),
team AS (
    SELECT edge.manager_id, count(*) AS n,
           count(CASE WHEN lower(rtrim(e.status)) = 'terminated' THEN 1 END) AS t,
           CAST(sum(e.salary) * 100 AS HUGEINT) AS ps, count(e.salary) AS paid
    FROM edge JOIN e ON e.employee_id = edge.employee_id
    GROUP BY edge.manager_id
)
SELECT m.employee_id AS manager_id,
       coalesce(m.first_name, '') || ' ' || coalesce(m.last_name, '') AS manager_name,
       m.job_title,
       CAST(team.n AS BIGINT) AS direct_reports,
       CAST(tot.total_reports AS BIGINT) AS total_reports,
       CASE WHEN team.n >= 9 THEN 'Wide' WHEN team.n >= 4 THEN 'Balanced' ELSE 'Narrow' END AS span_class,
       CAST(team.t AS BIGINT) AS terminated_reports,
       CAST(CAST((2 * team.t * 10000 + team.n) // (2 * team.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS turnover_rate,
       CAST(CAST(sign(ps) * ((2 * abs(ps) + paid) // (2 * nullif(paid, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_report_salary
FROM team JOIN tot ON tot.manager_id = team.manager_id JOIN e m ON m.employee_id = team.manager_id

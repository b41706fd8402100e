-- Active staff paid more than three sample deviations from their department and title mean.
WITH e AS (SELECT DISTINCT employee_id, dept_id, job_title, salary FROM hr_employees
           WHERE lower(rtrim(status)) = 'active' AND salary IS NOT NULL),
s AS (SELECT dept_id, job_title, count(*) AS n, avg(CAST(salary AS DOUBLE)) AS mu, stddev_samp(CAST(salary AS DOUBLE)) AS sd
      FROM e GROUP BY dept_id, job_title HAVING count(*) >= 5),
z AS (SELECT e.*, s.mu AS group_mean, (CAST(e.salary AS DOUBLE) - s.mu) / s.sd AS z_score
      FROM e JOIN s ON e.dept_id IS NOT DISTINCT FROM s.dept_id AND e.job_title IS NOT DISTINCT FROM s.job_title WHERE s.sd > 0)
SELECT employee_id, dept_id, job_title, salary, group_mean, z_score FROM z WHERE abs(z_score) > 3

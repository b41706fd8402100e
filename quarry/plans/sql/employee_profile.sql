-- One row per employee summarising reviews and training attempts.
WITH e AS (SELECT DISTINCT employee_id FROM hr_employees),
r AS (SELECT DISTINCT * FROM hr_performance_reviews),
ra AS (SELECT employee_id, count(*) AS n, max(review_date) AS latest,
              CAST(sum(performance_score) * 100 AS HUGEINT) AS sc, count(performance_score) AS k FROM r GROUP BY employee_id),
rl AS (SELECT r.employee_id, max(r.performance_score) AS latest_score FROM r JOIN ra ON r.employee_id = ra.employee_id AND r.review_date = ra.latest GROUP BY r.employee_id),
t AS (SELECT employee_id, count(*) AS n, count(*) FILTER (WHERE passed) AS p, max(completion_date) AS last
      FROM (SELECT DISTINCT * FROM hr_employee_training) GROUP BY employee_id)
SELECT e.employee_id, CAST(coalesce(ra.n, 0) AS BIGINT) AS review_count, ra.latest AS latest_review_date, rl.latest_score,
       CAST(CAST(sign(ra.sc) * ((2 * abs(ra.sc) * 1000000 + 100 * ra.k) // (200 * nullif(ra.k, 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS mean_score,
       CAST(coalesce(t.n, 0) AS BIGINT) AS attempts, CAST(coalesce(t.p, 0) AS BIGINT) AS passes, t.last AS last_completion_date
FROM e LEFT JOIN ra ON e.employee_id = ra.employee_id LEFT JOIN rl ON e.employee_id = rl.employee_id
LEFT JOIN t ON e.employee_id = t.employee_id

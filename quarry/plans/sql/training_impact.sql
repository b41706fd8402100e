-- Review scores on either side of each training attempt, found with ordered subqueries.
WITH t AS (SELECT DISTINCT * FROM hr_employee_training),
r AS (SELECT DISTINCT employee_id, review_id, review_date, performance_score AS s FROM hr_performance_reviews),
b AS (SELECT training_id, arg_max(s, (review_date, review_id)) AS s FROM t JOIN r USING (employee_id)
      WHERE review_date < completion_date GROUP BY 1),
a AS (SELECT training_id, arg_min(s, (review_date, review_id)) AS s FROM t JOIN r USING (employee_id)
      WHERE review_date > completion_date GROUP BY 1),
m AS (SELECT program_id, passed, CAST(CASE WHEN a.s IS NOT NULL THEN b.s * 100 END AS HUGEINT) AS x,
             CAST(CASE WHEN b.s IS NOT NULL THEN a.s * 100 END AS HUGEINT) AS y
      FROM t LEFT JOIN b USING (training_id) LEFT JOIN a USING (training_id)),
g AS (SELECT program_id, passed, count(*) AS n, count(x) AS k, sum(x) AS x, sum(y) AS y, sum(y) - sum(x) AS c
      FROM m GROUP BY 1, 2)
SELECT program_id, passed, CAST(n AS BIGINT) AS attempts, CAST(k AS BIGINT) AS measured,
       CAST((x * 20000 + k) // (2 * k) / 1000000.0 AS DECIMAL(18,6)) AS mean_before,
       CAST((y * 20000 + k) // (2 * k) / 1000000.0 AS DECIMAL(18,6)) AS mean_after,
       CAST(sign(c) * ((abs(c) * 20000 + k) // (2 * k)) / 1000000.0 AS DECIMAL(18,6)) AS mean_change
FROM g

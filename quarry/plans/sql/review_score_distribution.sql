-- Reviews per department id and review year in score bands, with the mean score.
WITH r AS (SELECT DISTINCT * FROM hr_performance_reviews),
e AS (SELECT DISTINCT employee_id, dept_id FROM hr_employees),
a AS (
    SELECT e.dept_id, CAST(year(r.review_date) AS INTEGER) AS review_year, count(*) AS n,
           count(*) FILTER (WHERE r.performance_score < 2) AS b1,
           count(*) FILTER (WHERE r.performance_score >= 2 AND r.performance_score < 3) AS b2,
           count(*) FILTER (WHERE r.performance_score >= 3 AND r.performance_score < 4) AS b3,
           count(*) FILTER (WHERE r.performance_score >= 4) AS b4,
           CAST(sum(r.performance_score) * 100 AS HUGEINT) AS sc, count(r.performance_score) AS k
    FROM r JOIN e ON r.employee_id = e.employee_id GROUP BY 1, 2
)
SELECT dept_id, review_year, CAST(n AS BIGINT) AS reviews, CAST(b1 AS BIGINT) AS below_2,
       CAST(b2 AS BIGINT) AS from_2_to_3, CAST(b3 AS BIGINT) AS from_3_to_4, CAST(b4 AS BIGINT) AS from_4,
       CAST(CAST(sign(sc) * ((2 * abs(sc) + k) // (2 * nullif(k, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_score
FROM a

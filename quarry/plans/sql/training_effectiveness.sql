-- Per training program with attempts: attempts, mean score, passes, pass rate and costs.
WITH t AS (SELECT DISTINCT * FROM hr_employee_training),
a AS (
    SELECT p.program_id, p.program_name, p.cost_per_employee, count(*) AS n,
           CAST(sum(t.score) * 100 AS HUGEINT) AS sc, count(t.score) AS k,
           count(CASE WHEN t.passed THEN 1 END) AS passed
    FROM t JOIN hr_training_programs p ON t.program_id = p.program_id
    GROUP BY p.program_id, p.program_name, p.cost_per_employee
), b AS (SELECT *, CAST(cost_per_employee * 100 AS HUGEINT) * n AS inv_cents FROM a)
SELECT program_name, CAST(n AS BIGINT) AS participants,
       CAST(CAST(sign(sc) * ((2 * abs(sc) * 1000000 + 100 * k) // (200 * nullif(k, 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_score,
       CAST(passed AS BIGINT) AS passed_count,
       CAST(CAST((2 * passed * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS pass_rate,
       cost_per_employee,
       CAST(cost_per_employee * n AS DECIMAL(20,2)) AS total_investment,
       CAST(CAST(sign(inv_cents) * ((2 * abs(inv_cents) * 100 + 100 * passed) // (200 * nullif(passed, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS cost_per_successful_completion
FROM b

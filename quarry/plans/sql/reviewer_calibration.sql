-- Each reviewer's review count, mean score and leniency against the mean of all reviews.
WITH r AS (SELECT DISTINCT * FROM hr_performance_reviews),
t AS (SELECT CAST(sum(performance_score) * 100 AS HUGEINT) AS s, count(performance_score) AS n FROM r),
a AS (SELECT reviewer_id, count(*) AS k, CAST(sum(performance_score) * 100 AS HUGEINT) AS sc, count(performance_score) AS kn
      FROM r WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id),
d AS (SELECT a.*, a.sc * t.n - t.s * a.kn AS num, a.kn * t.n AS den FROM a, t)
SELECT reviewer_id, CAST(k AS BIGINT) AS reviews,
       CAST(CAST(sign(sc) * ((2 * abs(sc) * 1000000 + 100 * kn) // (200 * nullif(kn, 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS mean_score,
       CAST(CAST(sign(num) * ((2 * abs(num) * 1000000 + 100 * den) // (200 * nullif(den, 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS leniency
FROM d

-- Customer ids joined into people through shared email addresses, followed step by step.
WITH RECURSIVE c AS (SELECT DISTINCT customer_id, lower(trim(email)) AS k FROM ec_customers),
l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM c a JOIN c b ON a.k = b.k AND a.k <> ''),
r AS (SELECT customer_id AS a, customer_id AS b FROM c UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
p AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS n FROM r GROUP BY a)
SELECT customer_id, person_id, CAST(n AS BIGINT) AS account_count FROM p

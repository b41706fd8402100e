-- Email addresses held by two or more customer ids, ignoring case and surrounding spaces.
WITH c AS (SELECT DISTINCT lower(trim(email)) AS email_key, customer_id FROM ec_customers)
SELECT email_key, CAST(count(*) AS BIGINT) AS customer_count FROM c
WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(*) >= 2

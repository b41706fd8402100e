WITH e AS (SELECT event_type, event_id, ts, CASE WHEN json_valid(props) THEN props END AS j FROM events WHERE props IS NOT NULL),
o AS (SELECT *, json_type(j) = 'OBJECT' AS good FROM e),
m AS (
  SELECT o.event_type, o.event_id, o.ts, x.key AS property,
         CASE x.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                     WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
  FROM o, json_each(o.j) x WHERE o.good
  UNION ALL SELECT event_type, event_id, ts, NULL, 'invalid' FROM o WHERE good IS NOT TRUE)
SELECT event_type, property, value_type, count(DISTINCT event_id) AS event_count, min(ts) AS first_seen
FROM m GROUP BY ALL

-- Every path is spelled out by joining the steps.
WITH v AS (SELECT DISTINCT user_id, ts FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT DISTINCT user_id, ts FROM events WHERE event_type = 'click'),
p AS (SELECT DISTINCT user_id, ts FROM events WHERE event_type = 'purchase'),
vc AS (SELECT v.user_id, v.ts AS first_ts, c.ts FROM v JOIN c ON v.user_id = c.user_id AND c.ts > v.ts
       AND c.ts <= v.ts + INTERVAL 24 HOUR),
paths AS (
  SELECT user_id, 1 AS steps, ts FROM v
  UNION ALL SELECT user_id, 2, ts FROM vc
  UNION ALL SELECT vc.user_id, 3, p.ts FROM vc JOIN p ON vc.user_id = p.user_id AND p.ts > vc.ts
            AND p.ts <= vc.first_ts + INTERVAL 24 HOUR)
SELECT user_id, CAST(max(steps) AS INTEGER) AS steps_reached, arg_min(ts, (-steps, ts)) AS reached_at
FROM paths GROUP BY user_id

-- Runs of three adjacent failed logins: first and last attempt.
WITH o AS (
  SELECT user_id, event_id, ts, result = 'fail' AND result IS NOT NULL AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS p
  FROM login_log
)
SELECT a.user_id, 3::INTEGER AS n, a.event_id AS start_id, c.event_id AS end_id,
       epoch_ms(a.ts) AS start_ts, epoch_ms(c.ts) AS end_ts
FROM o a JOIN o b ON a.user_id = b.user_id AND b.p = a.p + 1
         JOIN o c ON a.user_id = c.user_id AND c.p = a.p + 2
WHERE a.f AND b.f AND c.f

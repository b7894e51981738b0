-- Three adjacent failed logins of one user, in (ts, event_id) order; matches overlap.
WITH o AS (
  SELECT user_id, event_id, ts, result = 'fail' AND result IS NOT NULL AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS p
  FROM login_log
)
SELECT a.user_id, a.event_id AS first_id, b.event_id AS second_id, c.event_id AS third_id,
       epoch_ms(a.ts) AS first_ts, epoch_ms(b.ts) AS second_ts, epoch_ms(c.ts) AS third_ts
FROM o a JOIN o b ON a.user_id = b.user_id AND b.p = a.p + 1
         JOIN o c ON a.user_id = c.user_id AND c.p = a.p + 2
WHERE a.f AND b.f AND c.f

-- Per-user arrival-time sessions closed by a gap of more than 5 s.
WITH o AS (
  SELECT "user", received,
         CASE WHEN received - lag(received) OVER (PARTITION BY "user" ORDER BY received) <= 5000 THEN 0 ELSE 1 END AS new
  FROM click_log
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY "user" ORDER BY received ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT "user", epoch_ms(min(received)) AS session_start, epoch_ms(max(received) + 5000) AS session_end, count(*) AS cnt
FROM s GROUP BY "user", sid

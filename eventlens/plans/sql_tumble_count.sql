-- Hourly clicks per user, counting a row only if no earlier-arriving row reached its window end + 3 s.
WITH c AS (SELECT * FROM click_log WHERE ts IS NOT NULL), m AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
         ts // 3600000 * 3600000 + 3600000 AS we
  FROM c
)
SELECT "user", epoch_ms(we) AS window_end, count("user") AS cnt
FROM m WHERE prev_max IS NULL OR prev_max < we + 3000 GROUP BY "user", we

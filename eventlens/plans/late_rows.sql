-- Clicks routed to 'late' when at or behind the watermark (0 s disorder) they met.
WITH c AS (SELECT * FROM click_log WHERE ts IS NOT NULL), m AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM c
)
SELECT "offset", "user", url, ts, received,
       CASE WHEN wm IS NOT NULL AND ts <= wm THEN 'late' ELSE 'main' END AS route
FROM m

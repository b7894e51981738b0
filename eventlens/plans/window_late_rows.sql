-- Per-user 10 s window counts (5 s disorder) plus rows whose window had closed.
WITH c AS (SELECT * FROM click_log WHERE ts IS NOT NULL), m AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 - 1 AS wm,
         ts // 10000 * 10000 AS ws
  FROM c
), k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
                 WHEN wm < ws + 9999 + 0 THEN 'correction' ELSE 'diverted' END AS cls
  FROM m
)
SELECT 'count' AS kind, "user", epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*) AS cnt, NULL::BIGINT AS "offset"
FROM k WHERE cls = 'on_time' GROUP BY "user", ws
UNION ALL
SELECT 'diverted', "user", epoch_ms(ws), epoch_ms(ws + 10000), NULL::BIGINT, "offset" FROM k WHERE cls <> 'on_time'

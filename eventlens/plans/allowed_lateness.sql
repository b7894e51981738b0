-- Window firings with 5 s allowed lateness: on-time count, each straggler's re-fire, diverted rows.
WITH c AS (SELECT * FROM click_log WHERE ts IS NOT NULL), m AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 - 1 AS wm,
         ts // 10000 * 10000 AS ws
  FROM c
), k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
                 WHEN wm < ws + 9999 + 5000 THEN 'correction' ELSE 'diverted' END AS cls
  FROM m
), ot AS (
  SELECT "user", ws, count(*) AS n FROM k WHERE cls = 'on_time' GROUP BY "user", ws
), cr AS (
  SELECT k."user", k.ws, k."offset", coalesce(ot.n, 0) AS base, ot.n IS NOT NULL AS fired,
         row_number() OVER (PARTITION BY k."user", k.ws ORDER BY k."offset") AS r
  FROM k LEFT JOIN ot ON k."user" IS NOT DISTINCT FROM ot."user" AND k.ws = ot.ws
  WHERE cls = 'correction'
)
SELECT 'fire' AS kind, "user", epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       n AS cnt, NULL::BIGINT AS "offset" FROM ot
UNION ALL
SELECT 'fire', "user", epoch_ms(ws), epoch_ms(ws + 10000), base + r, "offset" FROM cr
UNION ALL
SELECT 'diverted', "user", epoch_ms(ws), epoch_ms(ws + 10000), NULL::BIGINT, "offset" FROM k WHERE cls = 'diverted'

-- Per-user 10 s window counts of rows that arrived before their window closed (5 s disorder).
WITH c AS (SELECT * FROM click_log WHERE ts IS NOT NULL), m AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 - 1 AS wm,
         ts // 10000 * 10000 AS ws
  FROM c
)
SELECT "user", epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS cnt
FROM m WHERE wm IS NULL OR wm < ws + 9999 GROUP BY "user", ws

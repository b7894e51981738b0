-- Per 10 s window, clicks on time, corrections and diverted over all users.
WITH c AS (SELECT * FROM click_log WHERE ts IS NOT NULL), m AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 - 1 AS wm,
         ts // 10000 * 10000 AS ws
  FROM c
), k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
                 WHEN wm < ws + 9999 + 5000 THEN 'correction' ELSE 'diverted' END AS cls
  FROM m
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count_if(cls = 'on_time') AS on_time, count_if(cls = 'correction') AS corrections,
       count_if(cls = 'diverted') AS diverted
FROM k GROUP BY ws

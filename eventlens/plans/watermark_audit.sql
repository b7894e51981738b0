-- Watermark met on arrival with 5 s disorder: max earlier ts - 5 s - 1 ms.
WITH m AS (
  SELECT "offset", ts,
         max(ts) OVER (ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 - 1 AS wm
  FROM click_log
)
SELECT "offset", epoch_ms(ts) AS ts, epoch_ms(wm) AS watermark, ts <= wm AS late FROM m

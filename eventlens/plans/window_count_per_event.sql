-- Running count of each click's user window, then each window's final count.
WITH c AS (SELECT *, ts // 10000 * 10000 AS ws FROM click_log WHERE ts IS NOT NULL)
SELECT "user", epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, 'element' AS fire, "offset",
       count(*) OVER (PARTITION BY "user", ws ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS cnt
FROM c
UNION ALL
SELECT "user", epoch_ms(ws), epoch_ms(ws + 10000), 'final', NULL::BIGINT, count(*) FROM c GROUP BY "user", ws

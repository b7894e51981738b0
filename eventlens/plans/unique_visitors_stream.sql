-- Distinct viewers per hour, counting a view only if no earlier view had reached the hour's end.
WITH fields AS (
  SELECT pos, string_split(line, ',') AS p FROM behavior_log
), views AS (
  SELECT pos, p[1] AS user_id, p[2] AS product_id, TRY_CAST(p[5] AS BIGINT) * 1000 AS ts_ms
  FROM fields
  WHERE len(p) >= 5 AND regexp_full_match(p[5], '[+-]?[0-9]{1,18}') AND p[4] = 'pv'
), marked AS (
  SELECT user_id, ts_ms // 3600000 * 3600000 AS ws,
         max(ts_ms) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM views
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end, count(DISTINCT user_id) AS uv
FROM marked WHERE prev_max IS NULL OR prev_max < ws + 3600000 GROUP BY ws

-- Distinct viewers per hour.
WITH fields AS (
  SELECT pos, string_split(line, ',') AS p FROM behavior_log
), views AS (
  SELECT pos, p[1] AS user_id, p[2] AS product_id, TRY_CAST(p[5] AS BIGINT) * 1000 AS ts_ms
  FROM fields
  WHERE len(p) >= 5 AND regexp_full_match(p[5], '[+-]?[0-9]{1,18}') AND p[4] = 'pv'
)
SELECT epoch_ms(ts_ms // 3600000 * 3600000) AS window_start, epoch_ms(ts_ms // 3600000 * 3600000 + 3600000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM views GROUP BY ts_ms // 3600000

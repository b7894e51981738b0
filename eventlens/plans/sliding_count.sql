-- Views per product per 1 h window sliding by 5 min; every view counts.
WITH fields AS (
  SELECT pos, string_split(line, ',') AS p FROM behavior_log
), views AS (
  SELECT pos, p[1] AS user_id, p[2] AS product_id, TRY_CAST(p[5] AS BIGINT) * 1000 AS ts_ms
  FROM fields
  WHERE len(p) >= 5 AND regexp_full_match(p[5], '[+-]?[0-9]{1,18}') AND p[4] = 'pv'
)
SELECT product_id, epoch_ms(end_ms - 3600000) AS window_start, epoch_ms(end_ms) AS window_end, count(*) AS views
FROM (SELECT product_id, (ts_ms // 300000 + j) * 300000 AS end_ms FROM views, range(1, 13) r(j))
GROUP BY product_id, end_ms

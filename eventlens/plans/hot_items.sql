-- Top three products per 1 h / 5 min hop window, counting a view only toward
-- windows still open when it arrived (no earlier view reached the window end).
WITH fields AS (
  SELECT pos, string_split(line, ',') AS p FROM behavior_log
), views AS (
  SELECT pos, p[1] AS user_id, p[2] AS product_id, TRY_CAST(p[5] AS BIGINT) * 1000 AS ts_ms
  FROM fields
  WHERE len(p) >= 5 AND regexp_full_match(p[5], '[+-]?[0-9]{1,18}') AND p[4] = 'pv'
), marked AS (
  SELECT product_id, ts_ms,
         max(ts_ms) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM views
), win AS (
  SELECT product_id, (ts_ms // 300000 + j) * 300000 AS end_ms, prev_max
  FROM marked, range(1, 13) r(j)
), counts AS (
  SELECT end_ms, product_id, count(*) AS views
  FROM win WHERE prev_max IS NULL OR prev_max < end_ms
  GROUP BY end_ms, product_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_ms ORDER BY views DESC, product_id) AS rn FROM counts
)
SELECT epoch_ms(end_ms - 3600000) AS window_start, epoch_ms(end_ms) AS window_end,
       CAST(rn AS BIGINT) AS rank, product_id, views
FROM ranked WHERE rn <= 3

-- Top three products per hop window by views, numbered by views then product id.
WITH fields AS (
  SELECT pos, string_split(line, ',') AS p FROM behavior_log
), views AS (
  SELECT pos, p[1] AS user_id, p[2] AS product_id, TRY_CAST(p[5] AS BIGINT) * 1000 AS ts_ms
  FROM fields
  WHERE len(p) >= 5 AND regexp_full_match(p[5], '[+-]?[0-9]{1,18}') AND p[4] = 'pv'
), counts AS (
  SELECT product_id, (ts_ms // 300000 + j) * 300000 AS end_ms, count(*) AS cnt
  FROM views, range(1, 13) r(j) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_ms ORDER BY cnt DESC, product_id) AS rn FROM counts
)
SELECT epoch_ms(end_ms) AS window_end, product_id, cnt, CAST(rn AS BIGINT) AS row_num FROM ranked WHERE rn <= 3

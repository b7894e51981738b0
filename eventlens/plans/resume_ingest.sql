-- Valid behaviour lines, typed.
WITH fields AS (
  SELECT pos, string_split(line, ',') AS p FROM behavior_log
)
SELECT pos, p[1] AS user_id, p[2] AS product_id, p[3] AS category_id, p[4] AS type,
       epoch_ms(TRY_CAST(p[5] AS BIGINT) * 1000) AS ts
FROM fields WHERE len(p) >= 5 AND regexp_full_match(p[5], '[+-]?[0-9]{1,18}')

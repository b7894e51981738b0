-- Every behaviour line typed, with invalid lines flagged and their fields null.
WITH fields AS (
  SELECT pos, line, string_split(line, ',') AS p,
         len(string_split(line, ',')) >= 5 AND regexp_full_match(string_split(line, ',')[5], '[+-]?[0-9]{1,18}') AS valid
  FROM behavior_log
)
SELECT pos,
       CASE WHEN valid THEN p[1] END AS user_id,
       CASE WHEN valid THEN p[2] END AS product_id,
       CASE WHEN valid THEN p[3] END AS category_id,
       CASE WHEN valid THEN p[4] END AS type,
       CASE WHEN valid THEN epoch_ms(TRY_CAST(p[5] AS BIGINT) * 1000) END AS ts,
       valid, line AS raw
FROM fields

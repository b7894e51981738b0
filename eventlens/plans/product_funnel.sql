WITH fields AS (
  SELECT string_split(line, ',') AS p FROM behavior_log
), steps AS (
  SELECT p[1] AS user_id, p[2] AS product_id, p[4] AS type, try_cast(p[5] AS bigint) AS ts
  FROM fields
  WHERE len(p) >= 5 AND regexp_full_match(p[5], '[+-]?[0-9]+') AND abs(try_cast(p[5] AS hugeint)) <= 9223372036854
), viewed AS (
  SELECT user_id, product_id, min(ts) AS ts FROM steps WHERE type = 'pv' GROUP BY ALL
), carted AS (
  SELECT user_id, product_id, min(c.ts) AS ts FROM viewed v JOIN steps c USING (user_id, product_id)
  WHERE c.type = 'cart' AND c.ts >= v.ts GROUP BY ALL
), bought AS (
  SELECT DISTINCT user_id, product_id FROM carted c JOIN steps b USING (user_id, product_id)
  WHERE b.type = 'buy' AND b.ts >= c.ts
)
SELECT product_id, count(*) AS viewers, count(c.ts) AS carters, count(b.product_id) AS buyers
FROM viewed v
LEFT JOIN carted c USING (user_id, product_id)
LEFT JOIN bought b USING (user_id, product_id)
GROUP BY product_id

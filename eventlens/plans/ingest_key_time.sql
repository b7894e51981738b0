-- 'key seconds' lines: valid when the second space-separated field is an integer written exactly.
WITH p AS (
  SELECT line_no, string_split(line, ' ') AS f FROM key_time_lines
), v AS (
  SELECT line_no, f, len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]{1,18}') AS valid FROM p
)
SELECT line_no, CASE WHEN valid THEN f[1] END AS key,
       CASE WHEN valid THEN epoch_ms(TRY_CAST(f[2] AS BIGINT) * 1000) END AS ts, valid
FROM v

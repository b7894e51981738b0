-- Tokens split on single spaces after trailing spaces are removed; a line of only spaces has none.
WITH t AS (
  SELECT CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM word_lines
)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w

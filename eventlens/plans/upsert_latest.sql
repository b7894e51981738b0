-- The snapshot after applying each user's highest-offset click.
WITH latest AS (
  SELECT username, url FROM (
    SELECT "user" AS username, url, row_number() OVER (PARTITION BY "user" ORDER BY "offset" DESC) AS rn
    FROM click_log WHERE "user" IS NOT NULL) WHERE rn = 1
)
SELECT coalesce(l.username, s.username) AS username, CASE WHEN l.username IS NOT NULL THEN l.url ELSE s.url END AS url
FROM url_snapshot s FULL OUTER JOIN latest l ON s.username = l.username

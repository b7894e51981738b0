-- Changes from the snapshot to its upserted state.
WITH latest AS (
  SELECT username, url FROM (
    SELECT "user" AS username, url, row_number() OVER (PARTITION BY "user" ORDER BY "offset" DESC) AS rn
    FROM click_log WHERE "user" IS NOT NULL) WHERE rn = 1
), new AS (
  SELECT coalesce(l.username, s.username) AS username, CASE WHEN l.username IS NOT NULL THEN l.url ELSE s.url END AS url
  FROM url_snapshot s FULL OUTER JOIN latest l ON s.username = l.username
), j AS (
  SELECT coalesce(o.username, n.username) AS username, o.username IS NOT NULL AS in_old, n.username IS NOT NULL AS in_new,
         o.url AS old_url, n.url AS new_url
  FROM url_snapshot o FULL OUTER JOIN new n ON o.username = n.username
)
SELECT '+I' AS op, username, new_url AS url FROM j WHERE NOT in_old
UNION ALL SELECT '-D', username, old_url FROM j WHERE NOT in_new
UNION ALL SELECT '-U', username, old_url FROM j WHERE in_old AND in_new AND old_url IS DISTINCT FROM new_url
UNION ALL SELECT '+U', username, new_url FROM j WHERE in_old AND in_new AND old_url IS DISTINCT FROM new_url

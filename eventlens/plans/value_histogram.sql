-- Per user, url -> clicks.
SELECT "user", map_from_entries(list(struct_pack(k := url, v := cnt))) AS urls
FROM (SELECT "user", url, count(*) AS cnt FROM click_log
      WHERE "user" IS NOT NULL AND url IS NOT NULL GROUP BY "user", url)
GROUP BY "user"

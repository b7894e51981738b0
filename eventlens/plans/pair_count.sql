-- Clicks per (user, url).
SELECT "user", url, count(*) AS cnt FROM click_log GROUP BY "user", url

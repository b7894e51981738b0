-- quietlynx's clicks once, tallheron's twice, nobody else's.
SELECT c."offset", c."user", c.url, c.ts, c.received
FROM click_log c, range(2) r(i)
WHERE (c."user" = 'quietlynx' AND i = 0) OR c."user" = 'tallheron'

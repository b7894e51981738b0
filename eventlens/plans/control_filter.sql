-- Clicks whose user equals the latest control value at the click's time.
WITH ctl AS (
  SELECT query, ts, lead(ts) OVER (ORDER BY ts, seq) AS next_ts FROM control_feed
)
SELECT c."offset", c."user", c.url, c.ts, c.received
FROM click_log c JOIN ctl ON c.ts >= ctl.ts AND (ctl.next_ts IS NULL OR c.ts < ctl.next_ts)
WHERE c."user" = ctl.query

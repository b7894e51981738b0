-- Clicks per user per 10 s event-time window.
SELECT "user", epoch_ms(ts // 10000 * 10000) AS window_start, epoch_ms(ts // 10000 * 10000 + 10000) AS window_end,
       count(*) AS cnt
FROM click_log WHERE ts IS NOT NULL GROUP BY "user", ts // 10000

-- Clicks per user per 10 s window of arrival time.
SELECT "user", epoch_ms(received // 10000 * 10000) AS window_start,
       epoch_ms(received // 10000 * 10000 + 10000) AS window_end, count(*) AS cnt
FROM click_log GROUP BY "user", received // 10000

-- One follow-up per (user, ts + 5 s).
SELECT DISTINCT "user", epoch_ms(ts + 5000) AS due FROM click_log WHERE ts IS NOT NULL

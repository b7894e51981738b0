-- One reminder per (user, received + 10 s or + 60 s).
SELECT DISTINCT "user", epoch_ms(received + d) AS due FROM click_log, (VALUES (10000), (60000)) v(d)

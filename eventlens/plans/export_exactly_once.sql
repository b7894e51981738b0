-- Every click row, unchanged.
SELECT "offset", "user", url, ts, received FROM click_log

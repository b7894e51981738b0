-- Clicks whose url contains './prod'.
SELECT "offset", "user", url, ts, received FROM click_log WHERE contains(url, './prod')

-- Non-null click count per distinct user value.
SELECT "user", count("user") AS cnt FROM click_log GROUP BY "user"

-- The airport feed, as written and read back.
SELECT * FROM airports

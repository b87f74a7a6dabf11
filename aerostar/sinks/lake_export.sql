-- The flights table, as exported and read back.
SELECT * FROM flights

-- The flights table as stored.
SELECT * FROM flights

-- The flight table after appending every flight record once.
SELECT * FROM flights

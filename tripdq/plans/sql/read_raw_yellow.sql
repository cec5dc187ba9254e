-- The raw yellow batch exactly as stored.
SELECT * FROM yellow_trips

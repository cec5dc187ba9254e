-- Yellow trips with wall-clock pickup and dropoff; stored timestamps already are wall-clock.
SELECT * FROM yellow_trips

-- Green trips with duration from times read as New York local time.
SELECT *,
  (epoch(timezone('America/New_York', date_trunc('second', lpep_dropoff_datetime)))
   - epoch(timezone('America/New_York', date_trunc('second', lpep_pickup_datetime)))) / 60.0 AS trip_duration
FROM green_trips

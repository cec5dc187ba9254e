-- Yellow trips with a positive duration.
WITH timed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration FROM yellow_trips
)
SELECT * FROM timed WHERE trip_duration > 0

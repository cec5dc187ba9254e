-- Raw yellow trips with duration in minutes between whole-second times.
SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration FROM yellow_trips

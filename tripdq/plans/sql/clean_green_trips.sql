-- The whole green batch, cleaned.
WITH filled AS (
  SELECT
    VendorID,
    lpep_pickup_datetime,
    lpep_dropoff_datetime,
    COALESCE(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
    COALESCE(RatecodeID, 1) AS RatecodeID,
    COALESCE(PULocationID, 0) AS PULocationID,
    COALESCE(DOLocationID, 0) AS DOLocationID,
    CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0.0 ELSE passenger_count END AS passenger_count,
    CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 0.0 ELSE trip_distance END AS trip_distance,
    CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 0.0 ELSE fare_amount END AS fare_amount,
    CASE WHEN extra IS NULL OR isnan(extra) THEN 0.0 ELSE extra END AS extra,
    CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 0.0 ELSE mta_tax END AS mta_tax,
    CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0.0 ELSE tip_amount END AS tip_amount,
    CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 0.0 ELSE tolls_amount END AS tolls_amount,
    ehail_fee,
    CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 0.0 ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END AS total_amount,
    COALESCE(payment_type, 1) AS payment_type,
    trip_type,
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0 ELSE congestion_surcharge END AS congestion_surcharge
  FROM green_trips
),
floored AS (
  SELECT * REPLACE (
    CASE WHEN fare_amount < 0 THEN 0.0 ELSE fare_amount END AS fare_amount,
    CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END AS total_amount)
  FROM filled
),
timed AS (
  SELECT *, CAST(year(lpep_pickup_datetime) AS INTEGER) AS year, CAST(month(lpep_pickup_datetime) AS INTEGER) AS month, CAST(day(lpep_pickup_datetime) AS INTEGER) AS day,
    (epoch(date_trunc('second', lpep_dropoff_datetime)) - epoch(date_trunc('second', lpep_pickup_datetime))) / 60.0 AS trip_duration
  FROM floored
  WHERE fare_amount BETWEEN 0 AND 500000
),
clean AS (
  SELECT * FROM timed WHERE trip_duration > 0
)
SELECT * FROM clean

-- The table after appending 2024-05-01 twice.
WITH typed AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
    CAST(RatecodeID AS INTEGER) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
    CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
  FROM yellow_trips
),
filled AS (
  SELECT
    VendorID,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0.0 ELSE passenger_count END AS passenger_count,
    CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 0.0 ELSE trip_distance END AS trip_distance,
    COALESCE(RatecodeID, 1) AS RatecodeID,
    COALESCE(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
    COALESCE(PULocationID, 0) AS PULocationID,
    COALESCE(DOLocationID, 0) AS DOLocationID,
    COALESCE(payment_type, 1) AS payment_type,
    CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 0.0 ELSE fare_amount END AS fare_amount,
    CASE WHEN extra IS NULL OR isnan(extra) THEN 0.0 ELSE extra END AS extra,
    CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 0.0 ELSE mta_tax END AS mta_tax,
    CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0.0 ELSE tip_amount END AS tip_amount,
    CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 0.0 ELSE tolls_amount END AS tolls_amount,
    CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 0.0 ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END AS total_amount,
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0 ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN Airport_fee IS NULL OR isnan(Airport_fee) THEN 0.0 ELSE Airport_fee END AS Airport_fee
  FROM typed
),
floored AS (
  SELECT * REPLACE (
    CASE WHEN fare_amount < 0 THEN 0.0 ELSE fare_amount END AS fare_amount,
    CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END AS total_amount)
  FROM filled
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-05-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-05-02 00:00:00'
),
timed AS (
  SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, CAST(day(tpep_pickup_datetime) AS INTEGER) AS day,
    (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration
  FROM floored
  WHERE fare_amount BETWEEN 0 AND 500000
),
clean AS (
  SELECT * FROM timed WHERE trip_duration > 0
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, trip_duration, year, month, day FROM clean
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, trip_duration, year, month, day FROM clean

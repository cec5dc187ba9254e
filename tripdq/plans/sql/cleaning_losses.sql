-- Per taxi layout and raw pickup day: rows in, dropped by fare cap, dropped by duration, kept.
WITH typed_yellow AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
    CAST(RatecodeID AS INTEGER) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
    CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
  FROM yellow_trips
),
filled_yellow AS (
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
  FROM typed_yellow
),
staged_yellow AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, CAST(day(tpep_pickup_datetime) AS INTEGER) AS day,
    COALESCE(CASE WHEN fare_amount < 0 THEN 0.0 ELSE fare_amount END BETWEEN 0 AND 500000, FALSE) AS fare_ok,
    COALESCE((epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 > 0, FALSE) AS duration_ok
  FROM filled_yellow
),
filled_green AS (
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
staged_green AS (
  SELECT CAST(year(lpep_pickup_datetime) AS INTEGER) AS year, CAST(month(lpep_pickup_datetime) AS INTEGER) AS month, CAST(day(lpep_pickup_datetime) AS INTEGER) AS day,
    COALESCE(CASE WHEN fare_amount < 0 THEN 0.0 ELSE fare_amount END BETWEEN 0 AND 500000, FALSE) AS fare_ok,
    COALESCE((epoch(date_trunc('second', lpep_dropoff_datetime)) - epoch(date_trunc('second', lpep_pickup_datetime))) / 60.0 > 0, FALSE) AS duration_ok
  FROM filled_green
)
SELECT 'yellow' AS layout, year, month, day, count(*) AS input_rows,
  count(*) FILTER (WHERE NOT fare_ok) AS dropped_fare,
  count(*) FILTER (WHERE fare_ok AND NOT duration_ok) AS dropped_duration,
  count(*) FILTER (WHERE fare_ok AND duration_ok) AS kept_rows
FROM staged_yellow GROUP BY year, month, day
UNION ALL
SELECT 'green' AS layout, year, month, day, count(*) AS input_rows,
  count(*) FILTER (WHERE NOT fare_ok) AS dropped_fare,
  count(*) FILTER (WHERE fare_ok AND NOT duration_ok) AS dropped_duration,
  count(*) FILTER (WHERE fare_ok AND duration_ok) AS kept_rows
FROM staged_green GROUP BY year, month, day

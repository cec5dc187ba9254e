-- Per pickup day of cleaned yellow trips, a profile of each numeric column.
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
SELECT year, month, day, count(*) AS rows, 'passenger_count' AS column_name, count(passenger_count) AS non_null,
  min(passenger_count) AS min, max(passenger_count) AS max, avg(passenger_count) AS mean, stddev_samp(passenger_count) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'trip_distance' AS column_name, count(trip_distance) AS non_null,
  min(trip_distance) AS min, max(trip_distance) AS max, avg(trip_distance) AS mean, stddev_samp(trip_distance) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'fare_amount' AS column_name, count(fare_amount) AS non_null,
  min(fare_amount) AS min, max(fare_amount) AS max, avg(fare_amount) AS mean, stddev_samp(fare_amount) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'extra' AS column_name, count(extra) AS non_null,
  min(extra) AS min, max(extra) AS max, avg(extra) AS mean, stddev_samp(extra) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'mta_tax' AS column_name, count(mta_tax) AS non_null,
  min(mta_tax) AS min, max(mta_tax) AS max, avg(mta_tax) AS mean, stddev_samp(mta_tax) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'tip_amount' AS column_name, count(tip_amount) AS non_null,
  min(tip_amount) AS min, max(tip_amount) AS max, avg(tip_amount) AS mean, stddev_samp(tip_amount) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'tolls_amount' AS column_name, count(tolls_amount) AS non_null,
  min(tolls_amount) AS min, max(tolls_amount) AS max, avg(tolls_amount) AS mean, stddev_samp(tolls_amount) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'improvement_surcharge' AS column_name, count(improvement_surcharge) AS non_null,
  min(improvement_surcharge) AS min, max(improvement_surcharge) AS max, avg(improvement_surcharge) AS mean, stddev_samp(improvement_surcharge) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'total_amount' AS column_name, count(total_amount) AS non_null,
  min(total_amount) AS min, max(total_amount) AS max, avg(total_amount) AS mean, stddev_samp(total_amount) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'congestion_surcharge' AS column_name, count(congestion_surcharge) AS non_null,
  min(congestion_surcharge) AS min, max(congestion_surcharge) AS max, avg(congestion_surcharge) AS mean, stddev_samp(congestion_surcharge) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'Airport_fee' AS column_name, count(Airport_fee) AS non_null,
  min(Airport_fee) AS min, max(Airport_fee) AS max, avg(Airport_fee) AS mean, stddev_samp(Airport_fee) AS stddev
FROM clean GROUP BY year, month, day
UNION ALL
SELECT year, month, day, count(*) AS rows, 'trip_duration' AS column_name, count(trip_duration) AS non_null,
  min(trip_duration) AS min, max(trip_duration) AS max, avg(trip_duration) AS mean, stddev_samp(trip_duration) AS stddev
FROM clean GROUP BY year, month, day

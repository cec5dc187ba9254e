-- Anomalous May 2024 days in each cleaned layout's daily metrics.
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
floored_yellow AS (
  SELECT * REPLACE (
    CASE WHEN fare_amount < 0 THEN 0.0 ELSE fare_amount END AS fare_amount,
    CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END AS total_amount)
  FROM filled_yellow
),
timed_yellow AS (
  SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, CAST(day(tpep_pickup_datetime) AS INTEGER) AS day,
    (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration
  FROM floored_yellow
  WHERE fare_amount BETWEEN 0 AND 500000
),
clean_yellow AS (
  SELECT * FROM timed_yellow WHERE trip_duration > 0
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
floored_green AS (
  SELECT * REPLACE (
    CASE WHEN fare_amount < 0 THEN 0.0 ELSE fare_amount END AS fare_amount,
    CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END AS total_amount)
  FROM filled_green
),
timed_green AS (
  SELECT *, CAST(year(lpep_pickup_datetime) AS INTEGER) AS year, CAST(month(lpep_pickup_datetime) AS INTEGER) AS month, CAST(day(lpep_pickup_datetime) AS INTEGER) AS day,
    (epoch(date_trunc('second', lpep_dropoff_datetime)) - epoch(date_trunc('second', lpep_pickup_datetime))) / 60.0 AS trip_duration
  FROM floored_green
  WHERE fare_amount BETWEEN 0 AND 500000
),
clean_green AS (
  SELECT * FROM timed_green WHERE trip_duration > 0
),
clean_fhvh AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhvhv_trips
),
clean_fhv AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhv_trips
),
days AS (
  SELECT CAST(d AS DATE) AS batch_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    CAST(day(d) AS INTEGER) AS day
  FROM generate_series(DATE '2024-05-01', DATE '2024-05-31', INTERVAL 1 DAY) AS s(d)
),
m_yellow AS (
  SELECT year, month, day, count(*) AS n, count(DISTINCT PULocationID) AS zones, count(VendorID) AS vendor_nn, count(*) FILTER (WHERE fare_amount BETWEEN 0 AND 400000 AND NOT isnan(fare_amount)) AS fare_ok
  FROM clean_yellow GROUP BY year, month, day
),
w_yellow AS (
  SELECT d.batch_date, COALESCE(m.n, 0) AS n, COALESCE(m.zones, 0) AS zones, m.vendor_nn, m.fare_ok
  FROM days d LEFT JOIN m_yellow m USING (year, month, day)
),m_green AS (
  SELECT year, month, day, count(*) AS n, count(DISTINCT PULocationID) AS zones, count(VendorID) AS vendor_nn, count(*) FILTER (WHERE fare_amount BETWEEN 0 AND 400000 AND NOT isnan(fare_amount)) AS fare_ok
  FROM clean_green GROUP BY year, month, day
),
w_green AS (
  SELECT d.batch_date, COALESCE(m.n, 0) AS n, COALESCE(m.zones, 0) AS zones, m.vendor_nn, m.fare_ok
  FROM days d LEFT JOIN m_green m USING (year, month, day)
),m_fhvh AS (
  SELECT year, month, day, count(*) AS n, count(DISTINCT PULocationID) AS zones
  FROM clean_fhvh GROUP BY year, month, day
),
w_fhvh AS (
  SELECT d.batch_date, COALESCE(m.n, 0) AS n, COALESCE(m.zones, 0) AS zones
  FROM days d LEFT JOIN m_fhvh m USING (year, month, day)
),m_fhv AS (
  SELECT year, month, day, count(*) AS n, count(DISTINCT PULocationID) AS zones
  FROM clean_fhv GROUP BY year, month, day
),
w_fhv AS (
  SELECT d.batch_date, COALESCE(m.n, 0) AS n, COALESCE(m.zones, 0) AS zones
  FROM days d LEFT JOIN m_fhv m USING (year, month, day)
),
series AS (
  SELECT 'yellow' AS layout, batch_date, 'row_count' AS metric, CAST(n AS DOUBLE) AS value FROM w_yellow UNION ALL
  SELECT 'yellow', batch_date, 'distinct_pickup_zones', CAST(zones AS DOUBLE) FROM w_yellow UNION ALL
  SELECT 'yellow', batch_date, 'vendor_completeness', CASE WHEN n = 0 THEN NULL ELSE CAST(vendor_nn AS DOUBLE) / n END FROM w_yellow UNION ALL
  SELECT 'yellow', batch_date, 'fare_in_range_ratio', CASE WHEN n = 0 THEN NULL ELSE CAST(fare_ok AS DOUBLE) / n END FROM w_yellow UNION ALL
  SELECT 'green' AS layout, batch_date, 'row_count' AS metric, CAST(n AS DOUBLE) AS value FROM w_green UNION ALL
  SELECT 'green', batch_date, 'distinct_pickup_zones', CAST(zones AS DOUBLE) FROM w_green UNION ALL
  SELECT 'green', batch_date, 'vendor_completeness', CASE WHEN n = 0 THEN NULL ELSE CAST(vendor_nn AS DOUBLE) / n END FROM w_green UNION ALL
  SELECT 'green', batch_date, 'fare_in_range_ratio', CASE WHEN n = 0 THEN NULL ELSE CAST(fare_ok AS DOUBLE) / n END FROM w_green UNION ALL
  SELECT 'fhvh' AS layout, batch_date, 'row_count' AS metric, CAST(n AS DOUBLE) AS value FROM w_fhvh UNION ALL
  SELECT 'fhvh', batch_date, 'distinct_pickup_zones', CAST(zones AS DOUBLE) FROM w_fhvh UNION ALL
  SELECT 'fhv' AS layout, batch_date, 'row_count' AS metric, CAST(n AS DOUBLE) AS value FROM w_fhv UNION ALL
  SELECT 'fhv', batch_date, 'distinct_pickup_zones', CAST(zones AS DOUBLE) FROM w_fhv
),
scored AS (
  SELECT layout, metric, batch_date, value,
    CAST(count(value) OVER w AS INTEGER) AS n_history,
    avg(value) OVER w AS mean,
    stddev_samp(value) OVER w AS stddev
  FROM series
  WINDOW w AS (PARTITION BY layout, metric ORDER BY batch_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT layout, metric, batch_date, value, n_history, mean, stddev,
  CASE WHEN value IS NULL OR n_history < 7 THEN NULL ELSE abs(value - mean) > 4 * stddev END AS is_anomaly
FROM scored

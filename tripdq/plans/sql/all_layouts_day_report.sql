-- Rows published and rules failed by the day job of 2024-05-01 for each layout.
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
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-05-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-05-02 00:00:00'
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
g_yellow AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE fare_amount BETWEEN 0 AND 400000 AND NOT isnan(fare_amount)) AS fare_ok, count(VendorID) AS vendor_nn, count(DISTINCT PULocationID) AS zones
  FROM clean_yellow
),
s_yellow AS (
SELECT 'rule' AS kind, 'ColumnValues' AS rule_type, 'fare_amount' AS column_name,
  CASE WHEN n = 0 THEN NULL ELSE CAST(fare_ok AS DOUBLE) / n END AS value,
  CASE WHEN fare_ok = n THEN 'Passed' ELSE 'Failed' END AS outcome,
  CASE WHEN fare_ok = n THEN NULL ELSE 'violated' END AS reason
FROM g_yellow
UNION ALL
SELECT 'rule', 'RowCount', NULL, CAST(n AS DOUBLE),
  CASE WHEN n > 100 THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN n > 100 THEN NULL ELSE 'violated' END
FROM g_yellow
UNION ALL
SELECT 'rule', 'ColumnCount', NULL, CAST(23 AS DOUBLE), 'Passed', NULL
FROM g_yellow
UNION ALL
SELECT 'rule', 'IsComplete', 'VendorID',
  CASE WHEN n = 0 THEN NULL ELSE CAST(vendor_nn AS DOUBLE) / n END,
  CASE WHEN vendor_nn = n THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN vendor_nn = n THEN NULL ELSE 'violated' END
FROM g_yellow
UNION ALL
SELECT 'analyzer', 'DistinctValuesCount', 'PULocationID', CAST(zones AS DOUBLE), NULL, NULL
FROM g_yellow
UNION ALL
SELECT 'analyzer', 'RowCount', NULL, CAST(n AS DOUBLE), NULL, NULL
FROM g_yellow
),
r_yellow AS (
  SELECT (SELECT count(*) FROM clean_yellow) AS rows_published,
    CAST((SELECT count(*) FROM s_yellow WHERE kind = 'rule' AND outcome = 'Failed') AS INTEGER) AS rules_failed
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
  WHERE lpep_pickup_datetime >= TIMESTAMP '2024-05-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2024-05-02 00:00:00'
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
g_green AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE fare_amount BETWEEN 0 AND 400000 AND NOT isnan(fare_amount)) AS fare_ok, count(VendorID) AS vendor_nn, count(DISTINCT PULocationID) AS zones
  FROM clean_green
),
s_green AS (
SELECT 'rule' AS kind, 'ColumnValues' AS rule_type, 'fare_amount' AS column_name,
  CASE WHEN n = 0 THEN NULL ELSE CAST(fare_ok AS DOUBLE) / n END AS value,
  CASE WHEN fare_ok = n THEN 'Passed' ELSE 'Failed' END AS outcome,
  CASE WHEN fare_ok = n THEN NULL ELSE 'violated' END AS reason
FROM g_green
UNION ALL
SELECT 'rule', 'RowCount', NULL, CAST(n AS DOUBLE),
  CASE WHEN n > 100 THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN n > 100 THEN NULL ELSE 'violated' END
FROM g_green
UNION ALL
SELECT 'rule', 'ColumnCount', NULL, CAST(24 AS DOUBLE), 'Passed', NULL
FROM g_green
UNION ALL
SELECT 'rule', 'IsComplete', 'VendorID',
  CASE WHEN n = 0 THEN NULL ELSE CAST(vendor_nn AS DOUBLE) / n END,
  CASE WHEN vendor_nn = n THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN vendor_nn = n THEN NULL ELSE 'violated' END
FROM g_green
UNION ALL
SELECT 'analyzer', 'DistinctValuesCount', 'PULocationID', CAST(zones AS DOUBLE), NULL, NULL
FROM g_green
UNION ALL
SELECT 'analyzer', 'RowCount', NULL, CAST(n AS DOUBLE), NULL, NULL
FROM g_green
),
r_green AS (
  SELECT (SELECT count(*) FROM clean_green) AS rows_published,
    CAST((SELECT count(*) FROM s_green WHERE kind = 'rule' AND outcome = 'Failed') AS INTEGER) AS rules_failed
),
clean_fhvh AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhvhv_trips
  WHERE pickup_datetime >= TIMESTAMP '2024-05-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-05-02 00:00:00'
),
g_fhvh AS (
  SELECT count(*) AS n, count(DISTINCT PULocationID) AS zones
  FROM clean_fhvh
),
s_fhvh AS (
SELECT 'rule' AS kind, 'ColumnValues' AS rule_type, 'fare_amount' AS column_name,
  CAST(NULL AS DOUBLE) AS value, 'Failed' AS outcome, 'missing_column' AS reason
FROM g_fhvh
UNION ALL
SELECT 'rule', 'RowCount', NULL, CAST(n AS DOUBLE),
  CASE WHEN n > 100 THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN n > 100 THEN NULL ELSE 'violated' END
FROM g_fhvh
UNION ALL
SELECT 'rule', 'ColumnCount', NULL, CAST(27 AS DOUBLE), 'Passed', NULL
FROM g_fhvh
UNION ALL
SELECT 'rule', 'IsComplete', 'VendorID', CAST(NULL AS DOUBLE), 'Failed', 'missing_column'
FROM g_fhvh
UNION ALL
SELECT 'analyzer', 'DistinctValuesCount', 'PULocationID', CAST(zones AS DOUBLE), NULL, NULL
FROM g_fhvh
UNION ALL
SELECT 'analyzer', 'RowCount', NULL, CAST(n AS DOUBLE), NULL, NULL
FROM g_fhvh
),
r_fhvh AS (
  SELECT (SELECT count(*) FROM clean_fhvh) AS rows_published,
    CAST((SELECT count(*) FROM s_fhvh WHERE kind = 'rule' AND outcome = 'Failed') AS INTEGER) AS rules_failed
),
clean_fhv AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhv_trips
  WHERE pickup_datetime >= TIMESTAMP '2024-05-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-05-02 00:00:00'
),
g_fhv AS (
  SELECT count(*) AS n, count(DISTINCT PULocationID) AS zones
  FROM clean_fhv
),
s_fhv AS (
SELECT 'rule' AS kind, 'ColumnValues' AS rule_type, 'fare_amount' AS column_name,
  CAST(NULL AS DOUBLE) AS value, 'Failed' AS outcome, 'missing_column' AS reason
FROM g_fhv
UNION ALL
SELECT 'rule', 'RowCount', NULL, CAST(n AS DOUBLE),
  CASE WHEN n > 100 THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN n > 100 THEN NULL ELSE 'violated' END
FROM g_fhv
UNION ALL
SELECT 'rule', 'ColumnCount', NULL, CAST(10 AS DOUBLE), 'Passed', NULL
FROM g_fhv
UNION ALL
SELECT 'rule', 'IsComplete', 'VendorID', CAST(NULL AS DOUBLE), 'Failed', 'missing_column'
FROM g_fhv
UNION ALL
SELECT 'analyzer', 'DistinctValuesCount', 'PULocationID', CAST(zones AS DOUBLE), NULL, NULL
FROM g_fhv
UNION ALL
SELECT 'analyzer', 'RowCount', NULL, CAST(n AS DOUBLE), NULL, NULL
FROM g_fhv
),
r_fhv AS (
  SELECT (SELECT count(*) FROM clean_fhv) AS rows_published,
    CAST((SELECT count(*) FROM s_fhv WHERE kind = 'rule' AND outcome = 'Failed') AS INTEGER) AS rules_failed
)
SELECT 'yellow' AS layout, 'yellow_tripdata' AS table_name, rows_published, rules_failed FROM r_yellow
UNION ALL
SELECT 'green' AS layout, 'green_tripdata' AS table_name, rows_published, rules_failed FROM r_green
UNION ALL
SELECT 'fhvh' AS layout, 'fhvh_tripdata' AS table_name, rows_published, rules_failed FROM r_fhvh
UNION ALL
SELECT 'fhv' AS layout, 'fhv_tripdata' AS table_name, rows_published, rules_failed FROM r_fhv

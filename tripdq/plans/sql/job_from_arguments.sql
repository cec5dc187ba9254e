-- What the job run from arguments for green trips of 2024-05-09 published.
WITH filled_green AS (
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
  WHERE lpep_pickup_datetime >= TIMESTAMP '2024-05-09 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2024-05-10 00:00:00'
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
)
SELECT 'green' AS layout, 'green_tripdata' AS table_name, 2024 AS year, 5 AS month, 9 AS day,
  rows_published, rules_failed AS checks_failed
FROM r_green

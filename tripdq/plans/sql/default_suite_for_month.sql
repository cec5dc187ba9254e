-- The default suite for every day of May 2024 over cleaned yellow trips.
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
),
g AS (
  SELECT year, month, day,
    count(*) AS n, count(*) FILTER (WHERE fare_amount BETWEEN 0 AND 400000 AND NOT isnan(fare_amount)) AS fare_ok, count(VendorID) AS vendor_nn, count(DISTINCT PULocationID) AS zones
  FROM clean
  GROUP BY year, month, day
),
expected AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
  FROM generate_series(DATE '2024-05-01', DATE '2024-05-31', INTERVAL 1 DAY) AS s(d)
),
gx AS (
  SELECT e.year, e.month, e.day, COALESCE(g.n, 0) AS n, COALESCE(g.fare_ok, 0) AS fare_ok,
    COALESCE(g.vendor_nn, 0) AS vendor_nn, COALESCE(g.zones, 0) AS zones
  FROM expected e LEFT JOIN g USING (year, month, day)
)
SELECT year, month, day, 'rule' AS kind, 'ColumnValues' AS rule_type, 'fare_amount' AS column_name,
  CASE WHEN n = 0 THEN NULL ELSE CAST(fare_ok AS DOUBLE) / n END AS value,
  CASE WHEN fare_ok = n THEN 'Passed' ELSE 'Failed' END AS outcome,
  CASE WHEN fare_ok = n THEN NULL ELSE 'violated' END AS reason
FROM gx
UNION ALL
SELECT year, month, day, 'rule', 'RowCount', NULL, CAST(n AS DOUBLE),
  CASE WHEN n > 100 THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN n > 100 THEN NULL ELSE 'violated' END
FROM gx
UNION ALL
SELECT year, month, day, 'rule', 'ColumnCount', NULL, CAST(23 AS DOUBLE), 'Passed', NULL
FROM gx
UNION ALL
SELECT year, month, day, 'rule', 'IsComplete', 'VendorID',
  CASE WHEN n = 0 THEN NULL ELSE CAST(vendor_nn AS DOUBLE) / n END,
  CASE WHEN vendor_nn = n THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN vendor_nn = n THEN NULL ELSE 'violated' END
FROM gx
UNION ALL
SELECT year, month, day, 'analyzer', 'DistinctValuesCount', 'PULocationID', CAST(zones AS DOUBLE), NULL, NULL
FROM gx
UNION ALL
SELECT year, month, day, 'analyzer', 'RowCount', NULL, CAST(n AS DOUBLE), NULL, NULL
FROM gx

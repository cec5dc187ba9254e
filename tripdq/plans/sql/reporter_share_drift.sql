-- Per layout and May 2024 day, drift of reporter shares against the previous seven days.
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
reported AS (
  SELECT 'yellow' AS layout, year, month, day, CAST(VendorID AS VARCHAR) AS reporter FROM clean_yellow
  UNION ALL
  SELECT 'green', year, month, day, CAST(VendorID AS VARCHAR) FROM clean_green
  UNION ALL
  SELECT 'fhvh', year, month, day, hvfhs_license_num FROM clean_fhvh
  UNION ALL
  SELECT 'fhv', year(pickup_datetime), month(pickup_datetime), day(pickup_datetime), dispatching_base_num FROM fhv_trips
),
counted AS (
  SELECT layout, make_date(year, month, day) AS batch_date, reporter, count(*) AS n
  FROM reported WHERE year = 2024 AND month = 5 GROUP BY ALL
),
baseline AS (
  SELECT layout, CAST(batch_date + INTERVAL (k) DAY AS DATE) AS batch_date, reporter, sum(n) AS base_n
  FROM counted, range(1, 8) AS r(k) GROUP BY ALL
),
joined AS (
  SELECT COALESCE(c.layout, b.layout) AS layout, COALESCE(c.batch_date, b.batch_date) AS batch_date,
    COALESCE(c.n, 0) AS n, COALESCE(b.base_n, 0) AS base_n
  FROM counted c FULL OUTER JOIN baseline b
    ON c.layout = b.layout AND c.batch_date = b.batch_date AND c.reporter IS NOT DISTINCT FROM b.reporter
),
totals AS (
  SELECT layout, batch_date, sum(n) AS rows, sum(base_n) AS baseline_rows, count(*) FILTER (WHERE n > 0) AS categories
  FROM joined GROUP BY ALL HAVING sum(n) > 0
),
drift AS (
  SELECT layout, batch_date, t.rows, t.baseline_rows, t.categories,
    sum(CASE WHEN t.baseline_rows > 0 THEN
      (greatest(n / t.rows, 1e-4) - greatest(base_n / t.baseline_rows, 1e-4))
      * ln(greatest(n / t.rows, 1e-4) / greatest(base_n / t.baseline_rows, 1e-4)) END) AS psi
  FROM joined JOIN totals t USING (layout, batch_date)
  GROUP BY ALL
)
SELECT layout, batch_date, CAST(rows AS BIGINT) AS rows, CAST(baseline_rows AS BIGINT) AS baseline_rows,
  categories, psi, CASE WHEN psi IS NULL THEN NULL ELSE psi > 0.25 END AS drifted
FROM drift

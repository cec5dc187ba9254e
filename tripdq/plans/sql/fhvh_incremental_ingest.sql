-- The ingest folder after all high-volume for-hire files.
WITH clean AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhvhv_trips
)
SELECT * FROM clean

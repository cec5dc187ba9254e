-- The whole fhv batch, cleaned.
WITH clean AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhv_trips
)
SELECT * FROM clean

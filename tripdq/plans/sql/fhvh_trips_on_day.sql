-- High-volume for-hire trips picked up on 2024-05-22, with date keys.
WITH clean AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhvhv_trips
  WHERE pickup_datetime >= TIMESTAMP '2024-05-22 00:00:00' AND pickup_datetime < TIMESTAMP '2024-05-23 00:00:00'
)
SELECT * FROM clean

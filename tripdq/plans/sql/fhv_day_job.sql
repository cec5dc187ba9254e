-- The published for-hire partition of 2024-05-01 after the day job.
WITH clean AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhv_trips
  WHERE pickup_datetime >= TIMESTAMP '2024-05-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-05-02 00:00:00'
)
SELECT * FROM clean

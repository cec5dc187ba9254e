-- Per layout and raw pickup day, exact duplicate rows.
SELECT 'yellow' AS layout, year, month, day, CAST(sum(copies) AS BIGINT) AS rows,
  count(*) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows
FROM (
  SELECT *, count(*) AS copies
  FROM (SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, CAST(day(tpep_pickup_datetime) AS INTEGER) AS day FROM yellow_trips)
  GROUP BY ALL
) GROUP BY year, month, day
UNION ALL
SELECT 'green' AS layout, year, month, day, CAST(sum(copies) AS BIGINT) AS rows,
  count(*) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows
FROM (
  SELECT *, count(*) AS copies
  FROM (SELECT *, CAST(year(lpep_pickup_datetime) AS INTEGER) AS year, CAST(month(lpep_pickup_datetime) AS INTEGER) AS month, CAST(day(lpep_pickup_datetime) AS INTEGER) AS day FROM green_trips)
  GROUP BY ALL
) GROUP BY year, month, day
UNION ALL
SELECT 'fhvh' AS layout, year, month, day, CAST(sum(copies) AS BIGINT) AS rows,
  count(*) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows
FROM (
  SELECT *, count(*) AS copies
  FROM (SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day FROM fhvhv_trips)
  GROUP BY ALL
) GROUP BY year, month, day
UNION ALL
SELECT 'fhv' AS layout, year, month, day, CAST(sum(copies) AS BIGINT) AS rows,
  count(*) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows
FROM (
  SELECT *, count(*) AS copies
  FROM (SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day FROM fhv_trips)
  GROUP BY ALL
) GROUP BY year, month, day

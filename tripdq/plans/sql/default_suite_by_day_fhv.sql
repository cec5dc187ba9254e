-- The default suite per pickup day of cleaned fhv trips.
WITH clean AS (
  SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day
  FROM fhv_trips
),
g AS (
  SELECT year, month, day,
    count(*) AS n, count(DISTINCT PULocationID) AS zones
  FROM clean
  GROUP BY year, month, day
)
SELECT year, month, day, 'rule' AS kind, 'ColumnValues' AS rule_type, 'fare_amount' AS column_name,
  CAST(NULL AS DOUBLE) AS value, 'Failed' AS outcome, 'missing_column' AS reason
FROM g
UNION ALL
SELECT year, month, day, 'rule', 'RowCount', NULL, CAST(n AS DOUBLE),
  CASE WHEN n > 100 THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN n > 100 THEN NULL ELSE 'violated' END
FROM g
UNION ALL
SELECT year, month, day, 'rule', 'ColumnCount', NULL, CAST(10 AS DOUBLE), 'Passed', NULL
FROM g
UNION ALL
SELECT year, month, day, 'rule', 'IsComplete', 'VendorID', CAST(NULL AS DOUBLE), 'Failed', 'missing_column'
FROM g
UNION ALL
SELECT year, month, day, 'analyzer', 'DistinctValuesCount', 'PULocationID', CAST(zones AS DOUBLE), NULL, NULL
FROM g
UNION ALL
SELECT year, month, day, 'analyzer', 'RowCount', NULL, CAST(n AS DOUBLE), NULL, NULL
FROM g

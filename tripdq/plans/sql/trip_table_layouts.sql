-- Layout and time columns of each trip table.
SELECT * FROM (VALUES
  ('yellow_trips', 'yellow', 'tpep_pickup_datetime', 'tpep_dropoff_datetime'),
  ('green_trips', 'green', 'lpep_pickup_datetime', 'lpep_dropoff_datetime'),
  ('fhvhv_trips', 'fhvh', 'pickup_datetime', 'dropoff_datetime'),
  ('fhv_trips', 'fhv', 'pickup_datetime', 'dropOff_datetime')
) AS t(table_name, layout, pickup_column, dropoff_column)

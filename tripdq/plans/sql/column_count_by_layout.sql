-- Width of each cleaned layout and whether it exceeds five.
SELECT * FROM (VALUES
  ('yellow', 23, 'Passed'), ('green', 24, 'Passed'), ('fhvh', 27, 'Passed'), ('fhv', 10, 'Passed')
) AS t(layout, column_count, outcome)

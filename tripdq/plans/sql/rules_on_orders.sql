-- The default suite's rule kinds over the orders table.
WITH g AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE o_totalprice BETWEEN 0 AND 400000 AND NOT isnan(o_totalprice)) AS ok,
    count(o_custkey) AS nn,
    count(DISTINCT o_orderstatus) AS d
  FROM orders
)
SELECT 'rule' AS kind, 'ColumnValues' AS rule_type, 'o_totalprice' AS column_name,
  CASE WHEN n = 0 THEN NULL ELSE CAST(ok AS DOUBLE) / n END AS value,
  CASE WHEN ok = n THEN 'Passed' ELSE 'Failed' END AS outcome,
  CASE WHEN ok = n THEN NULL ELSE 'violated' END AS reason
FROM g
UNION ALL
SELECT 'rule', 'RowCount', NULL, CAST(n AS DOUBLE), CASE WHEN n > 100 THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN n > 100 THEN NULL ELSE 'violated' END FROM g
UNION ALL
SELECT 'rule', 'ColumnCount', NULL, CAST(6 AS DOUBLE), 'Passed', NULL FROM g
UNION ALL
SELECT 'rule', 'IsComplete', 'o_custkey', CASE WHEN n = 0 THEN NULL ELSE CAST(nn AS DOUBLE) / n END,
  CASE WHEN nn = n THEN 'Passed' ELSE 'Failed' END, CASE WHEN nn = n THEN NULL ELSE 'violated' END FROM g
UNION ALL
SELECT 'analyzer', 'DistinctValuesCount', 'o_orderstatus', CAST(d AS DOUBLE), NULL, NULL FROM g
UNION ALL
SELECT 'analyzer', 'RowCount', NULL, CAST(n AS DOUBLE), NULL, NULL FROM g

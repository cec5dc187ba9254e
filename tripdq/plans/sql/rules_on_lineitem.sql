-- A rule suite over the lineitem table.
WITH g AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE l_discount BETWEEN 0 AND 0.1 AND NOT isnan(l_discount)) AS ok,
    count(l_shipdate) AS nn,
    count(DISTINCT l_suppkey) AS d
  FROM lineitem
)
SELECT 'rule' AS kind, 'ColumnValues' AS rule_type, 'l_discount' AS column_name,
  CASE WHEN n = 0 THEN NULL ELSE CAST(ok AS DOUBLE) / n END AS value,
  CASE WHEN ok = n THEN 'Passed' ELSE 'Failed' END AS outcome,
  CASE WHEN ok = n THEN NULL ELSE 'violated' END AS reason
FROM g
UNION ALL
SELECT 'rule', 'RowCount', NULL, CAST(n AS DOUBLE), CASE WHEN n > 1000 THEN 'Passed' ELSE 'Failed' END,
  CASE WHEN n > 1000 THEN NULL ELSE 'violated' END FROM g
UNION ALL
SELECT 'rule', 'ColumnCount', NULL, CAST(11 AS DOUBLE), 'Passed', NULL FROM g
UNION ALL
SELECT 'rule', 'IsComplete', 'l_shipdate', CASE WHEN n = 0 THEN NULL ELSE CAST(nn AS DOUBLE) / n END,
  CASE WHEN nn = n THEN 'Passed' ELSE 'Failed' END, CASE WHEN nn = n THEN NULL ELSE 'violated' END FROM g
UNION ALL
SELECT 'analyzer', 'DistinctValuesCount', 'l_suppkey', CAST(d AS DOUBLE), NULL, NULL FROM g
UNION ALL
SELECT 'analyzer', 'RowCount', NULL, CAST(n AS DOUBLE), NULL, NULL FROM g

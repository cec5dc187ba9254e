-- May 2024 runs outside a weekday baseline learned from January-April runs.
WITH latest AS (
  SELECT context, batch_date, metric, value, run_id, run_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY context, batch_date, metric ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM dq_run_history
  ) WHERE rn = 1
),
base AS (
  SELECT context, metric, CAST(isodow(batch_date) AS INTEGER) AS weekday,
    CAST(count(value) AS INTEGER) AS n_train, avg(value) AS expected, stddev_samp(value) AS stddev
  FROM latest
  WHERE batch_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-30' AND value IS NOT NULL
  GROUP BY context, metric, isodow(batch_date)
),
scored AS (
  SELECT l.context, l.metric, l.batch_date, CAST(isodow(l.batch_date) AS INTEGER) AS weekday, l.value,
    b.expected, b.stddev, COALESCE(b.n_train, 0) AS n_train
  FROM latest l LEFT JOIN base b
    ON l.context = b.context AND l.metric = b.metric AND isodow(l.batch_date) = b.weekday
  WHERE l.batch_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
)
SELECT context, metric, batch_date, weekday, value, expected, stddev, n_train,
  CASE WHEN value IS NULL OR n_train < 5 THEN NULL ELSE abs(value - expected) > 4 * stddev END AS is_anomaly
FROM scored

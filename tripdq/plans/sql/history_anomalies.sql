-- Recorded runs whose metric departs from the feed's recent runs.
WITH latest AS (
  SELECT context, batch_date, metric, value, run_id, run_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY context, batch_date, metric ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM dq_run_history
  ) WHERE rn = 1
),
series AS (SELECT context, metric, batch_date, value FROM latest),
scored AS (
  SELECT context, metric, batch_date, value,
    CAST(count(value) OVER w AS INTEGER) AS n_history,
    avg(value) OVER w AS mean,
    stddev_samp(value) OVER w AS stddev
  FROM series
  WINDOW w AS (PARTITION BY context, metric ORDER BY batch_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT context, metric, batch_date, value, n_history, mean, stddev,
  CASE WHEN value IS NULL OR n_history < 7 THEN NULL ELSE abs(value - mean) > 4 * stddev END AS is_anomaly
FROM scored

-- The keyed table after merging every recorded run, latest run winning.
WITH latest AS (
  SELECT context, batch_date, metric, value, run_id, run_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY context, batch_date, metric ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM dq_run_history
  ) WHERE rn = 1
)
SELECT context, batch_date, metric, value, run_id, run_ts FROM latest

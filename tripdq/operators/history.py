"""Metric history: keeping each run's results, and the latest value per key.

Runs are stored in Parquet folders partitioned by the columns that identify a run, and written
with dynamic partition overwrite, so a rerun replaces exactly its own partitions and nothing
else. "Latest run wins" is a chain of ``max_by`` aggregations (greatest run id per run time,
then greatest run time per key), which Spark hash-aggregates map-side, so a key rerun many times
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def publish_run(results: DataFrame, path: str, context: str, run_id: str) -> None:
    """Store one run's results under ``context`` and ``run_id``; a rerun replaces only its own run."""
    (
        results.select(F.lit(context).alias("context"), F.lit(run_id).alias("run_id"), "*")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("context", "run_id")
        .parquet(path)
    )


def read_runs(spark: SparkSession, path: str, results_schema: StructType) -> DataFrame:
    """Read a run history back, ``context`` and ``run_id`` first, both as text."""
    schema = StructType(
        list(results_schema.fields)
        + [StructField("context", StringType()), StructField("run_id", StringType())]
    )
    df = spark.read.schema(schema).parquet(path)
    return df.select("context", "run_id", *results_schema.fieldNames())


def latest_per_key(
    df: DataFrame,
    keys: tuple[str, ...] | list[str],
    order: tuple[str, ...] | list[str],
    carry: tuple[str, ...] | list[str],
) -> DataFrame:
    """Per ``keys``, the row with the greatest ``order`` values (compared left to right).

    Returns ``keys``, then the ``carry`` columns of the winning row. Order columns must not be
    NULL. The comparison is done one order column at a time, innermost first, with ``max_by``
    over primitive values, so every step is a hash aggregation combined map-side: a key repeated
    a million times reaches each shuffle once per task.
    """
    keys, order = list(keys), list(order)
    values = [c for c in carry if c not in order]
    step = df.select(*keys, *order, *values)
    for i in range(len(order) - 1, -1, -1):
        by, last = keys + order[:i], order[i]
        inner = order[i + 1 :]
        step = step.groupBy(*by).agg(
            F.max(last).alias(last),
            *[F.max_by(c, last).alias(c) for c in inner + values],
        )
    return step.select(*keys, *carry)


def latest_runs(history: DataFrame) -> DataFrame:
    """Keep the latest run of every (context, batch_date, metric): greatest run_ts, then run_id."""
    return latest_per_key(
        history,
        ("context", "batch_date", "metric"),
        ("run_ts", "run_id"),
        ("value", "run_id", "run_ts"),
    )


def merge_latest(spark: SparkSession, table: str, location: str, updates: DataFrame) -> None:
    """Upsert metric runs into the keyed table ``table`` stored at ``location``.

    Rows are applied in order of ``run_ts`` then ``run_id`` per (context, batch_date, metric);
    replaying rows already applied changes nothing. Only the contexts present in ``updates`` are
    read and rewritten (the table is partitioned by context). The merged rows are checkpointed
    to the shared checkpoint folder first, which cuts the lineage back to the table they replace.
    Rows are dealt by context before the write, so a context gets files by its size, not by tasks.
    """
    keys = ("context", "batch_date", "metric")
    carry = ("value", "run_id", "run_ts")
    incoming = updates.select(*keys, *carry)
    current = spark.table(table).select(*keys, *carry)
    touched = incoming.select("context").distinct()
    current = current.join(touched, on="context", how="left_semi")
    merged = latest_per_key(current.unionByName(incoming), keys, ("run_ts", "run_id"), carry)
    merged = merged.select("batch_date", "metric", *carry, "context").checkpoint(eager=True)
    (
        merged.hint("rebalance", "context").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("context")
        .parquet(location)
    )
    spark.catalog.refreshTable(table)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def create_latest_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the keyed latest-value table, partitioned by context, if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (batch_date DATE, metric STRING, value DOUBLE, "
        f"run_id BIGINT, run_ts TIMESTAMP_NTZ, context STRING) USING parquet "
        f"PARTITIONED BY (context) LOCATION '{location}'"
    )


# Which suite check measures which monitored metric: (kind, rule_type, column) -> metric name.
SUITE_METRICS = {
    ("analyzer", "RowCount", None): "row_count",
    ("analyzer", "DistinctValuesCount", "PULocationID"): "distinct_pickup_zones",
    ("rule", "IsComplete", "VendorID"): "vendor_completeness",
    ("rule", "ColumnValues", "fare_amount"): "fare_in_range_ratio",
}


def results_to_history(results: DataFrame, metrics: dict = SUITE_METRICS) -> DataFrame:
    """Turn published suite results (with ``year, month, day``) into ``batch_date, metric, value`` rows.

    Only the checks listed in ``metrics`` are kept; every other column of ``results`` (such as
    ``context`` and ``run_id``) is carried along.
    """
    metric = F.lit(None).cast("string")
    for (kind, rule_type, column), name in metrics.items():
        same_column = F.col("column_name").isNull() if column is None else (F.col("column_name") == column)
        metric = F.when((F.col("kind") == kind) & (F.col("rule_type") == rule_type) & same_column, name).otherwise(metric)
    keep = [c for c in results.columns if c not in ("kind", "rule_type", "column_name", "value", "outcome", "reason")]
    return results.select(
        *keep, F.make_date("year", "month", "day").alias("batch_date"), metric.alias("metric"), "value"
    ).where(F.col("metric").isNotNull())


def publish_daily_runs(results: DataFrame, path: str, context: str) -> None:
    """Store per-day suite results as one run per day (``run-YYYYMMDD``) under ``context``.

    Rerunning a day replaces only that day's run.
    """
    run_id = F.concat(F.lit("run-"), F.date_format(F.make_date("year", "month", "day"), "yyyyMMdd"))
    (
        results.select(F.lit(context).alias("context"), run_id.alias("run_id"), "*")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("context", "run_id")
        .parquet(path)
    )

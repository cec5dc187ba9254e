"""The cleaning and quality job for one trip batch.

Steps: read the batch with its stored schema, recognise its layout, clean it (one pickup day if
asked), replace the layout's snapshot folder, evaluate the quality suite, keep the results under
a context name and run id, and publish the rows to the layout's date-partitioned table.

The cleaned batch is materialised once, as the snapshot; evaluation and publishing read the
snapshot back instead of recomputing the cleaning from the raw batch, and the written snapshot
also cuts the lineage, so a lost executor only recomputes tasks of the current step. A failed
rule is reported and never blocks a write.

Without a day, a run touches every day present in the batch, so the caller must choose the write
mode explicitly; with a day the run replaces just that day's partition, which makes reruns and
day-by-day backfills safe.
"""

from __future__ import annotations

import datetime as dt
import argparse
import hashlib
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdq.operators import anomalies as A
from tripdq.operators import history as H
from tripdq.operators import quality as Q
from tripdq.operators.cleaning import as_day, clean_layout
from tripdq.sources import tables as T
from tripdq.sources.layouts import LAYOUTS, Layout, detect_layout
from tripdq.sources.scan import scan_parquet

DEFAULT_CONTEXT = "default_context"

# What each run stores of its quality results, besides its context and run id.
RESULTS_SCHEMA = StructType()
for _name, _type in {
    "layout": "string", "table_name": "string", "year": "integer", "month": "integer", "day": "integer", "kind": "string",
    "rule_type": "string", "column_name": "string", "value": "double", "outcome": "string", "reason": "string",
}.items():
    RESULTS_SCHEMA.add(_name, _type)


@dataclass(frozen=True)
class JobReport:
    """What one run resolved and published."""

    layout: str
    table: str
    day: dt.date | None
    mode: str
    run_id: str
    snapshot: str
    results_path: str
    rows_published: int
    rules_failed: int


def resolve_table(layout: Layout, table: str | None, database: str | None = None) -> str:
    """The target table: the layout's default when empty, in ``database`` unless it names its own.

    The default table name of another layout is rejected, however it is written.
    """
    *own, name = (table or layout.table).split(".")
    for other in LAYOUTS:
        if other.name != layout.name and name.lower() == other.table.lower():
            raise ValueError(f"table {table!r} holds {other.name} trips, but the batch is {layout.name}")
    return ".".join([*(own or ([database] if database else [])), name])


def check_table_layout(spark: SparkSession, table: str, layout: Layout) -> None:
    """Reject an existing table whose columns are those of another layout."""
    if spark.catalog.tableExists(table):
        found = detect_layout(spark.table(table))
        if found.name != layout.name:
            raise ValueError(f"table {table!r} holds {found.name} trips, but the batch is {layout.name}")


def default_run_id(table: str, layout: Layout, source: str, day: dt.date | None) -> str:
    """A run id that only reruns of the same table, layout and batch share.

    A one-day run is identified by its day, any other by its input location.
    """
    if day:
        batch = f"{day:%Y%m%d}"
    else:
        path = source.rstrip("/")
        batch = f"{path.rsplit('/', 1)[-1].removesuffix('.parquet')}-{hashlib.sha256(path.encode()).hexdigest()[:8]}"
    return re.sub(r"[^A-Za-z0-9._-]", "_", f"run-{table}-{layout.name}-{batch}")


def results_path(root: str) -> str:
    return f"{root.rstrip('/')}/dq_results"


def table_folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/tables/{table}"


def in_pickup_order(spark: SparkSession, source: str, root: str) -> str:
    """Copy the batch at ``source`` to a new folder below ``root``, each file ordered by pickup time; return the folder.

    A one-day run reads only its day's pages and row groups from the copy, so a run for each day
    of a month reads the batch about once in all, not once a day. The rows stay as they are.
    """
    raw = scan_parquet(spark, source)
    layout = detect_layout(raw)
    path = f"{root.rstrip('/')}/ordered/{layout.name}-{uuid.uuid4().hex[:12]}"
    # Each file is ordered by itself: nothing is shuffled, and a day's rows are still read by many tasks.
    raw.sortWithinPartitions(layout.pickup).write.parquet(path)
    return path


def run_job(
    spark: SparkSession,
    source: str,
    root: str,
    database: str,
    table: str | None = None,
    day=None,
    mode: str | None = None,
    context: str = DEFAULT_CONTEXT,
    run_id: str | None = None,
    suite=Q.DEFAULT_SUITE,
    database_location: str | None = None,
) -> JobReport:
    """Run the job on the batch at ``source``, writing under the shared folder ``root``.

    ``day`` is a date or ``(year, month, day)`` parts (any empty part: the whole batch).
    ``mode`` is ``replace_days`` or ``append``; it defaults to ``replace_days`` only for a
    one-day run. Tables are created in ``database`` if missing, and with ``database_location`` the
    database too. Nothing is created or written before all arguments have been checked.
    """
    if not source:
        raise ValueError("an input location is required")
    raw = scan_parquet(spark, source)
    layout = detect_layout(raw)
    qualified = resolve_table(layout, table, database)
    check_table_layout(spark, qualified, layout)
    day = as_day(day)
    if mode is None:
        if day is None:
            raise ValueError("a run without a day must name its write mode: replace_days or append")
        mode = T.REPLACE_DAYS
    if mode not in T.WRITE_MODES:
        raise ValueError(f"write mode must be one of {T.WRITE_MODES}, got {mode!r}")
    owner, table_name = qualified.rsplit(".", 1)
    run_id = run_id or default_run_id(qualified, layout, source, day)
    if database_location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_location}'")

    snapshot = T.write_snapshot(clean_layout(raw, layout, day), root, layout.name)
    batch = spark.read.parquet(snapshot)
    rows = batch.count()

    keys = [
        F.lit(layout.name).alias("layout"),
        F.lit(table_name).alias("table_name"),
        F.lit(day.year if day else None).cast("int").alias("year"),
        F.lit(day.month if day else None).cast("int").alias("month"),
        F.lit(day.day if day else None).cast("int").alias("day"),
    ]
    results = Q.evaluate_suite(batch, suite).select(*keys, "*")
    path = results_path(root)
    H.publish_run(results, path, context, run_id)

    folder = table_name if owner == database else qualified
    T.create_trip_table(spark, layout, qualified, table_folder(root, folder))
    written_days = None if day is None else ([(day.year, day.month, day.day)] if rows else [])
    T.write_partitioned(spark, batch, qualified, mode, written_days)

    published = H.read_runs(spark, path, RESULTS_SCHEMA).where(
        (F.col("context") == context) & (F.col("run_id") == run_id)
    )
    failed = published.where((F.col("kind") == Q.RULE) & (F.col("outcome") == Q.FAILED)).count()
    return JobReport(layout.name, qualified, day, mode, run_id, snapshot, path, rows, failed)


def anomalies_of_runs(spark: SparkSession, root: str, min_history: int = 7) -> DataFrame:
    """Days whose metrics, as stored by one-day runs of the job under ``root``, depart from earlier days.

    Each layout, table and metric of a context is a series of its own. Of several runs for the same
    day, the one with the greatest run id counts. Whole-batch runs have no day and are left out.
    A day is judged once ``min_history`` earlier ones are known.
    """
    runs = H.read_runs(spark, results_path(root), RESULTS_SCHEMA)
    history = H.results_to_history(runs).where(F.col("batch_date").isNotNull())
    keys = ("context", "layout", "table_name", "metric")
    latest = H.latest_per_key(history, (*keys, "batch_date"), ("run_id",), ("value",))
    return A.detect_anomalies(latest, keys, min_history=min_history)


def judge_runs(spark: SparkSession, root: str, min_history: int = 7) -> DataFrame:
    """Every check's stored result of each one-day run under ``root``, judged by the same layout's earlier days.

    Like ``anomalies_of_runs``, but for all checks and with their outcomes.
    """
    runs = H.read_runs(spark, results_path(root), RESULTS_SCHEMA).where(F.col("day").isNotNull())
    dated = runs.withColumn("batch_date", F.make_date("year", "month", "day"))
    keys = ("context", "layout", "table_name", "kind", "rule_type", "column_name")
    latest = H.latest_per_key(dated, (*keys, "batch_date"), ("run_id",), ("value", "outcome"))
    return A.detect_anomalies(latest, keys, min_history=min_history)


def run_from_arguments(
    spark: SparkSession, args: dict, root: str, database: str, mode: str | None = None, database_location: str | None = None
) -> JobReport:
    """Run the job from command-line style arguments ``PREFIX``, ``TABLE_NAME``, ``YEAR``,
    ``MONTH``, ``DAY`` and optionally ``MODE``.

    A missing input location, or a target table of another layout, is rejected before anything
    is written. With any date part empty the whole batch is processed, which needs ``MODE``.
    """
    source = (args.get("PREFIX") or "").strip()
    if not source:
        raise ValueError("argument PREFIX (the input location) is required")
    day = as_day((args.get("YEAR"), args.get("MONTH"), args.get("DAY")))
    mode = mode or (args.get("MODE") or None)
    context = args.get("CONTEXT") or DEFAULT_CONTEXT
    return run_job(spark, source, root, database, args.get("TABLE_NAME") or None, day, mode, context, database_location=database_location)


ARGUMENTS = ("PREFIX", "TABLE_NAME", "YEAR", "MONTH", "DAY", "MODE", "ROOT", "DATABASE", "CONTEXT")


def main(argv: list[str] | None = None) -> JobReport:
    """Command line, for example ``spark-submit tripdq/plans/job.py --PREFIX <batch> --ROOT <shared
    folder> --DATABASE trips --YEAR 2024 --MONTH 05 --DAY 1``. Prints what the run published."""
    parser = argparse.ArgumentParser(description="Clean a trip batch, check its quality and publish it.")
    for name in ARGUMENTS:
        parser.add_argument(f"--{name}", default="")
    args = vars(parser.parse_args(argv))
    if not args["PREFIX"].strip() or not args["ROOT"] or not args["DATABASE"]:
        parser.error("--PREFIX (input location), --ROOT (shared output folder) and --DATABASE are required")
    spark = SparkSession.builder.appName("tripdq-job").getOrCreate()
    location = f"{args['ROOT'].rstrip('/')}/{args['DATABASE']}.db"
    report = run_from_arguments(spark, args, args["ROOT"], args["DATABASE"], database_location=location)
    print(report)
    return report


if __name__ == "__main__":
    main()


def report_frame(spark: SparkSession, reports: list[JobReport]) -> DataFrame:
    """One row per run: layout, table, date parts, rows published and rules failed."""
    rows = [
        (
            r.layout,
            r.table.split(".")[-1],
            r.day.year if r.day else None,
            r.day.month if r.day else None,
            r.day.day if r.day else None,
            r.rows_published,
            r.rules_failed,
        )
        for r in reports
    ]
    return spark.createDataFrame(
        rows,
        "layout STRING, table_name STRING, year INT, month INT, day INT, rows_published BIGINT, rules_failed INT",
    )

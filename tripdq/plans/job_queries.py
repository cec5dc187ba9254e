"""Ready-made runs of the job and of its sinks, each in a fresh folder and database.

Every function performs its writes when called and returns the published rows read back, so
the result shows what a reader of the table or folder sees afterwards.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.functions.timestamps import ntz_literal
from tripdq.operators import cleaning as C
from tripdq.plans.common import DEFAULT_DAY, LAYOUT_NAMES, batch_path, clean_batch, month_bounds, raw_batch
from tripdq.plans.job import JobReport, anomalies_of_runs, in_pickup_order, report_frame, run_from_arguments, run_job
from tripdq.plans.publishing import create_unified_table, publish_passing, publish_unified
from tripdq.session import fresh_database, fresh_folder
from tripdq.sources import tables as T
from tripdq.sources.layouts import DATE_KEYS, YELLOW, layout_named
from tripdq.sources.scan import read_table


def _workspace(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = fresh_folder(spark, purpose)
    return root, fresh_database(spark, root)


def _day_job(spark: SparkSession, tables_dir: str, layout: str, day: dt.date) -> DataFrame:
    root, db = _workspace(spark, f"{layout}-day-job")
    report = run_job(spark, batch_path(tables_dir, layout), root, db, day=day)
    return T.read_published(spark, report.table, day)


def yellow_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on yellow trips for the default day; returns that day's published partition."""
    return _day_job(spark, tables_dir, "yellow", DEFAULT_DAY)


def green_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on green trips for 2024-05-09, a day with many missing vendors."""
    return _day_job(spark, tables_dir, "green", dt.date(2024, 5, 9))


def fhvh_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on high-volume for-hire trips for the default day."""
    return _day_job(spark, tables_dir, "fhvh", DEFAULT_DAY)


def fhv_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job on for-hire trips for the default day."""
    return _day_job(spark, tables_dir, "fhv", DEFAULT_DAY)


def _month_job(spark: SparkSession, tables_dir: str, layout: str, root: str, db: str) -> JobReport:
    return run_job(spark, batch_path(tables_dir, layout), root, db, mode=T.REPLACE_DAYS)


def _days_of(report: JobReport, spark: SparkSession) -> DataFrame:
    return spark.read.parquet(report.snapshot).select(*DATE_KEYS).distinct()


def yellow_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monthly yellow batch, no day filter, over a table that already holds a day.

    Returns the table's rows for every day the batch touches, stray days included.
    """
    root, db = _workspace(spark, "yellow-month-job")
    run_job(spark, batch_path(tables_dir, "yellow"), root, db, day=DEFAULT_DAY)
    report = _month_job(spark, tables_dir, "yellow", root, db)
    days = _days_of(report, spark).select(*[F.col(k).alias(f"__{k}") for k in DATE_KEYS])
    table = spark.table(report.table)
    same_day = [table[k].eqNullSafe(days[f"__{k}"]) for k in DATE_KEYS]
    return table.join(days, on=same_day, how="left_semi")


def fhv_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monthly for-hire batch; trips with unknown pickup go to the NULL-key partition."""
    root, db = _workspace(spark, "fhv-month-job")
    report = _month_job(spark, tables_dir, "fhv", root, db)
    return spark.table(report.table)


def published_day_after_month_job(spark: SparkSession, tables_dir: str, day=dt.date(2024, 5, 14)) -> DataFrame:
    """One day of the yellow table left by the month job, read through the catalog by partition."""
    root, db = _workspace(spark, "read-published")
    report = _month_job(spark, tables_dir, "yellow", root, db)
    return T.read_published(spark, report.table, day)


def all_layouts_day_report(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Run the day job for all four layouts; report rows published and rules failed per layout."""
    root, db = _workspace(spark, "all-layouts")
    reports = [
        run_job(spark, batch_path(tables_dir, name), root, db, day=day)
        for name in ("yellow", "green", "fhvh", "fhv")
    ]
    return report_frame(spark, reports).select("layout", "table_name", "rows_published", "rules_failed")


def _days_of_month(year: int, month: int) -> list[dt.date]:
    first, last = month_bounds(year, month)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_month(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 5, rerun_day: int = 14) -> DataFrame:
    """Backfill a month one day per run, then rerun one day; returns the whole table."""
    root, db = _workspace(spark, "backfill")
    source = in_pickup_order(spark, batch_path(tables_dir, "yellow"), root)
    report = None
    for day in _days_of_month(year, month) + [dt.date(year, month, rerun_day)]:
        report = run_job(spark, source, root, db, day=day)
    return spark.table(report.table)


def anomalies_from_job_runs(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 5) -> DataFrame:
    """Run the job on green trips for each day of a month, then judge every day's stored quality
    metrics against those of the days before it."""
    root, db = _workspace(spark, "job-anomalies")
    source = in_pickup_order(spark, batch_path(tables_dir, "green"), root)
    for day in _days_of_month(year, month):
        run_job(spark, source, root, db, day=day)
    return anomalies_of_runs(spark, root)


# Command-line style arguments of one job run: input, empty table name (the layout's default) and day.
ENTRY_ARGUMENTS = {"TABLE_NAME": "", "YEAR": "2024", "MONTH": "05", "DAY": "9"}


def job_from_arguments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job on the green batch from command-line style arguments and report what it did."""
    root, db = _workspace(spark, "job-arguments")
    args = {"PREFIX": batch_path(tables_dir, "green"), **ENTRY_ARGUMENTS}
    report = run_from_arguments(spark, args, root, db)
    return report_frame(spark, [report]).withColumnRenamed("rules_failed", "checks_failed")


def snapshot_after_two_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned default day, then the next day, to the snapshot folder; read it back."""
    root = fresh_folder(spark, "snapshot")
    path = None
    for day in (DEFAULT_DAY, DEFAULT_DAY + dt.timedelta(days=1)):
        path = T.write_snapshot(clean_batch(spark, tables_dir, "yellow", day), root, "yellow")
    return spark.read.parquet(path)


def _clean_days(spark: SparkSession, tables_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    clean = clean_batch(spark, tables_dir, "yellow")
    pickup = F.col(YELLOW.pickup)
    return clean.where((pickup >= ntz_literal(first)) & (pickup < ntz_literal(last + dt.timedelta(days=1))))


def _fresh_yellow_table(spark: SparkSession, purpose: str) -> str:
    root, db = _workspace(spark, purpose)
    table = f"{db}.yellow_tripdata"
    T.create_trip_table(spark, YELLOW, table, f"{root}/tables/yellow_tripdata")
    return table


def replace_days_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write May 1-2, then May 2-3 in replace-days mode; May 2 comes from the second write only."""
    table = _fresh_yellow_table(spark, "replace-days")
    d1 = DEFAULT_DAY
    T.write_partitioned(spark, _clean_days(spark, tables_dir, d1, d1 + dt.timedelta(days=1)), table, T.REPLACE_DAYS)
    second = _clean_days(spark, tables_dir, d1 + dt.timedelta(days=1), d1 + dt.timedelta(days=2))
    T.write_partitioned(spark, second, table, T.REPLACE_DAYS)
    return spark.table(table)


def append_day_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned default day twice; every row appears twice."""
    table = _fresh_yellow_table(spark, "append")
    for _ in range(2):
        T.write_partitioned(spark, clean_batch(spark, tables_dir, "yellow", DEFAULT_DAY), table, T.APPEND)
    return spark.table(table)


def evolve_with_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A declared table holding filled rows without duration gains ``trip_duration`` on the next write."""
    table = _fresh_yellow_table(spark, "evolve")
    layout = layout_named("yellow")
    next_day = DEFAULT_DAY + dt.timedelta(days=1)
    filled = C.prepare(raw_batch(spark, tables_dir, "yellow"), layout, next_day, fill=True)
    T.write_partitioned(spark, filled, table, T.REPLACE_DAYS)
    T.write_partitioned(spark, clean_batch(spark, tables_dir, "yellow", DEFAULT_DAY), table, T.REPLACE_DAYS)
    return spark.table(table)


def unified_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned trips of all layouts, published as one table and read back by name."""
    root, db = _workspace(spark, "unified-trips")
    table, zones = f"{db}.trips", read_table(spark, tables_dir, "taxi_zones")
    create_unified_table(spark, table, f"{root}/trips")
    for name in LAYOUT_NAMES:
        publish_unified(spark, clean_batch(spark, tables_dir, name), layout_named(name), zones, table)
    trips = spark.table(table)
    return trips.select("layout", *[c for c in trips.columns if c not in ("layout", *DATE_KEYS)], *DATE_KEYS)


def trips_accounted_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the passing trips of every layout, and report per day how many were published, held or set aside."""
    root, db = _workspace(spark, "passing-trips")
    zones = read_table(spark, tables_dir, "taxi_zones")
    reports = [publish_passing(spark, clean_batch(spark, tables_dir, name), layout_named(name), zones, db, root).select(F.lit(name).alias("layout"), "*") for name in LAYOUT_NAMES]
    return reduce(DataFrame.unionByName, reports)

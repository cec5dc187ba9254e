"""Ready-made streaming runs over a folder of tables, each with a fresh sink and checkpoint.

A trip table of the folder is read as a file stream (its stored schema declared up front) and
every run processes what is available, then stops. The results are read back in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.operators import quality as Q
from tripdq.plans.common import batch_path, raw_batch
from tripdq.session import fresh_folder
from tripdq.sources.layouts import DATE_KEYS, layout_named
from tripdq.sources.scan import stream_location
from tripdq.streaming import incremental as S


def _source(spark: SparkSession, tables_dir: str, layout: str):
    """Folder, file-name filter and stored schema of a layout's batch, for a file stream."""
    folder, glob = stream_location(spark, batch_path(tables_dir, layout))
    return folder, glob, raw_batch(spark, tables_dir, layout).schema


def _ingest(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    folder, glob, schema = _source(spark, tables_dir, layout)
    root = fresh_folder(spark, f"{layout}-ingest")
    sink, checkpoint = f"{root}/sink", f"{root}/checkpoint"
    cleaned = None
    for _ in range(2):
        cleaned = S.ingest_incremental(spark, folder, layout_named(layout), schema, sink, checkpoint, glob)
    return S.read_ingested(spark, sink, cleaned)


def yellow_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean newly arrived yellow files into a date-partitioned folder; a second run adds nothing."""
    return _ingest(spark, tables_dir, "yellow")


def fhvh_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest newly arrived high-volume for-hire files with date keys; a second run adds nothing."""
    return _ingest(spark, tables_dir, "fhvh")


def _running(spark: SparkSession, tables_dir: str, purpose: str):
    folder, glob, schema = _source(spark, tables_dir, "yellow")
    root = fresh_folder(spark, purpose)
    stream = S.clean_stream(S.read_stream(spark, folder, schema, glob), layout_named("yellow"))
    return stream, f"{root}/updates", f"{root}/checkpoint"


def streaming_daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned yellow trips per pickup day, kept up to date while files stream in."""
    stream, log, checkpoint = _running(spark, tables_dir, "daily-volume")
    logged = S.running_aggregates(stream, list(DATE_KEYS), {"trips": F.count(F.lit(1))}, log, checkpoint)
    return S.latest_state(spark, log, list(DATE_KEYS), ["trips"], logged)


def streaming_daily_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned yellow trips and estimated distinct pickup zones per day, kept up to date."""
    stream, log, checkpoint = _running(spark, tables_dir, "daily-zones")
    aggregates = {
        "trips": F.count(F.lit(1)),
        "distinct_zones": F.approx_count_distinct("PULocationID", 0.01),
    }
    logged = S.running_aggregates(stream, list(DATE_KEYS), aggregates, log, checkpoint)
    return S.latest_state(spark, log, list(DATE_KEYS), ["trips", "distinct_zones"], logged)


def streaming_default_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default suite's rules and row-count analyzer per pickup day, kept up to date."""
    stream, log, checkpoint = _running(spark, tables_dir, "daily-suite")
    logged = S.running_suite(stream, Q.DEFAULT_SUITE, list(DATE_KEYS), log, checkpoint)
    keys = [*DATE_KEYS, "kind", "rule_type"]
    values = ["column_name", "value", "outcome", "reason"]
    latest = S.latest_state(spark, log, keys, values, logged)
    return latest.select(*DATE_KEYS, "kind", "rule_type", *values)


def touched_day_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest new yellow files, then recompute the default suite for the days they touched."""
    folder, glob, schema = _source(spark, tables_dir, "yellow")
    root = fresh_folder(spark, "touched-days")
    layout = layout_named("yellow")
    sink, results = f"{root}/sink", f"{root}/results"
    ingested = S.ingest_incremental(spark, folder, layout, schema, sink, f"{root}/ingest-checkpoint", glob)
    S.recompute_touched_days(spark, ingested, sink, results, f"{root}/recompute-checkpoint")
    return spark.read.parquet(results).select(*DATE_KEYS, *Q.CORE_COLUMNS)

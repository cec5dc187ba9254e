"""Shared pieces of the ready-made queries: where each layout's batch lives, and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.operators.cleaning import clean_layout
from tripdq.sources.layouts import LAYOUTS, layout_named
from tripdq.sources.scan import read_table, table_path

# Table holding each layout's raw batch inside a folder of tables.
BATCH_TABLES = {
    "yellow": "yellow_trips",
    "green": "green_trips",
    "fhvh": "fhvhv_trips",
    "fhv": "fhv_trips",
}
LAYOUT_NAMES = tuple(layout.name for layout in LAYOUTS)

# The job's default run day, and the month its batches cover.
DEFAULT_DAY = dt.date(2024, 5, 1)
BATCH_MONTH = (2024, 5)


def batch_path(tables_dir: str, layout: str) -> str:
    return table_path(tables_dir, BATCH_TABLES[layout])


def raw_batch(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    return read_table(spark, tables_dir, BATCH_TABLES[layout])


def clean_batch(spark: SparkSession, tables_dir: str, layout: str, day=None) -> DataFrame:
    """The cleaned batch of ``layout``, optionally one pickup day of it."""
    return clean_layout(raw_batch(spark, tables_dir, layout), layout_named(layout), day)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """The first and last day of a month."""
    following = dt.date(year + month // 12, month % 12 + 1, 1)
    return dt.date(year, month, 1), following - dt.timedelta(days=1)


def clean_month(spark: SparkSession, tables_dir: str, layout: str, year_month: tuple[int, int]) -> DataFrame:
    """The cleaned trips of ``layout`` picked up in one month; the scan skips other months."""
    first, last = month_bounds(*year_month)
    return clean_layout(raw_batch(spark, tables_dir, layout), layout_named(layout), first, last=last)


def month_days(spark: SparkSession, year: int, month: int) -> DataFrame:
    """One row per calendar day of a month: ``year, month, day`` as INT and ``batch_date``."""
    first, last = month_bounds(year, month)
    return (
        spark.range((last - first).days + 1)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("batch_date"))
        .select(
            F.year("batch_date").cast("int").alias("year"),
            F.month("batch_date").cast("int").alias("month"),
            F.dayofmonth("batch_date").cast("int").alias("day"),
            "batch_date",
        )
    )

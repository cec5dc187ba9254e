"""Ready-made cleaning queries over a folder of tables (one ``<name>.parquet`` per table).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. All are narrow
projections and filters over one scan: no shuffle, and the day filters reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripdq.functions.values import conformed_columns
from tripdq.operators import cleaning as C
from tripdq.plans.common import BATCH_TABLES, DEFAULT_DAY, LAYOUT_NAMES, clean_batch, raw_batch
from tripdq.sources.layouts import FHV, GREEN, YELLOW, detect_layout

ZONE = "America/New_York"


def read_raw_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw yellow batch exactly as stored: names, types, NULLs and NaNs untouched."""
    return raw_batch(spark, tables_dir, "yellow")


def trip_table_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout and time columns recognised for each trip table, from its column names only."""
    rows = []
    for layout_name in LAYOUT_NAMES:
        df = raw_batch(spark, tables_dir, layout_name)
        layout = detect_layout(df)
        rows.append((BATCH_TABLES[layout_name], layout.name, layout.pickup, layout.dropoff))
    return spark.createDataFrame(
        rows, "table_name STRING, layout STRING, pickup_column STRING, dropoff_column STRING"
    )


def yellow_normalized_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips with pickup and dropoff cast in place to wall-clock timestamps."""
    return C.normalize_timestamps(raw_batch(spark, tables_dir, "yellow"), (YELLOW.pickup, YELLOW.dropoff))


def fhv_with_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips with integer year, month and day of pickup; NULL pickup keeps NULL keys."""
    df = C.normalize_timestamps(raw_batch(spark, tables_dir, "fhv"), (FHV.pickup, FHV.dropoff))
    return C.add_date_keys(df, FHV.pickup)


def fhvh_trips_on_day(spark: SparkSession, tables_dir: str, day=("2024", "5", "22")) -> DataFrame:
    """High-volume for-hire trips picked up on one day, with date keys."""
    return clean_batch(spark, tables_dir, "fhvh", day)


def _filled(spark: SparkSession, tables_dir: str, layout) -> DataFrame:
    df = C.normalize_timestamps(raw_batch(spark, tables_dir, layout.name), (layout.pickup, layout.dropoff))
    return C.conform_types(C.fill_defaults(df, layout.defaults), layout)


def yellow_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips in published types with NULL and NaN replaced by the fixed defaults."""
    return _filled(spark, tables_dir, YELLOW)


def green_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips with NULL and NaN replaced by the defaults; vendor, ehail fee and trip type kept."""
    return _filled(spark, tables_dir, GREEN)


def yellow_floored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled yellow trips with negative fare and total set to zero; no row dropped."""
    return C.floor_values(yellow_filled(spark, tables_dir), YELLOW.floor_columns)


def yellow_in_fare_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled and floored yellow trips whose fare lies in [0, 500000]."""
    return C.filter_range(yellow_floored(spark, tables_dir), YELLOW.fare_column, *YELLOW.fare_range)


def yellow_with_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow trips with trip_duration in minutes between whole-second times."""
    df = C.normalize_timestamps(raw_batch(spark, tables_dir, "yellow"), (YELLOW.pickup, YELLOW.dropoff))
    return C.add_duration(df, YELLOW.pickup, YELLOW.dropoff)


def green_with_local_duration(spark: SparkSession, tables_dir: str, zone: str = ZONE) -> DataFrame:
    """Raw green trips with trip_duration computed from times read as local time in ``zone``."""
    df = C.normalize_timestamps(raw_batch(spark, tables_dir, "green"), (GREEN.pickup, GREEN.dropoff))
    return C.add_duration(df, GREEN.pickup, GREEN.dropoff, zone)


def yellow_positive_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips with a positive duration only."""
    return C.filter_positive(yellow_with_duration(spark, tables_dir))


def yellow_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yellow batch cast to the published table's declared names, order and types."""
    df = raw_batch(spark, tables_dir, "yellow")
    return df.select(*conformed_columns(df, YELLOW.declared_schema, keep_extra=False))


def clean_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole yellow batch cleaned, without a day filter."""
    return clean_batch(spark, tables_dir, "yellow")


def clean_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole green batch cleaned with the taxi rules on its lpep_ columns."""
    return clean_batch(spark, tables_dir, "green")


def clean_fhvh_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole high-volume for-hire batch with date keys; nothing filled or dropped."""
    return clean_batch(spark, tables_dir, "fhvh")


def clean_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole for-hire batch with date keys; nothing filled or dropped."""
    return clean_batch(spark, tables_dir, "fhv")


def clean_yellow_default_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """One pickup day of cleaned yellow trips, by default the job's default day."""
    return clean_batch(spark, tables_dir, "yellow", day)


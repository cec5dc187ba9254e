"""Publishing cleaned batches: snapshot folders and date-partitioned catalog tables.

* A snapshot is one unpartitioned Parquet folder per layout, replaced whole by every write.
* A published table is an external Parquet table partitioned by ``year, month, day``. Writes go
  to the table's folder with dynamic partition overwrite (``replace_days``: only the days present
  in the batch are replaced, an empty batch replaces nothing) or plain ``append``; the new
  partitions are then registered in the catalog so SQL readers see them.
* Columns new to the table, such as ``trip_duration``, are added to its schema before the write,
  so older partitions read NULL for them.

Before writing, rows are rebalanced on the date keys: each day's rows end up in a few large
files instead of one small file per task and day, and AQE splits a day that holds a large share
of the batch across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdq.functions.timestamps import parse_day
from tripdq.functions.values import conformed_columns
from tripdq.sources.layouts import DATE_KEYS, Layout

REPLACE_DAYS = "replace_days"
APPEND = "append"
WRITE_MODES = (REPLACE_DAYS, APPEND)


def snapshot_path(root: str, layout_name: str) -> str:
    return f"{root.rstrip('/')}/processed_data/{layout_name}"


def write_snapshot(df: DataFrame, root: str, layout_name: str) -> str:
    """Replace ``<root>/processed_data/<layout>`` with ``df``, unpartitioned; return the folder."""
    path = snapshot_path(root, layout_name)
    df.write.mode("overwrite").parquet(path)
    return path


def table_location(spark: SparkSession, table: str) -> str:
    """Folder of a catalog table, from its extended description."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"table {table} has no location")


def create_trip_table(spark: SparkSession, layout: Layout, table: str, location: str) -> None:
    """Create the layout's external table with its declared columns, partitioned by date keys."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({layout.declared_ddl}, year INT, month INT, day INT) "
        f"USING parquet PARTITIONED BY (year, month, day) LOCATION '{location}'"
    )


def data_schema(spark: SparkSession, table: str) -> StructType:
    """The table's columns other than its partition columns, in table order."""
    schema = spark.table(table).schema
    return StructType([f for f in schema.fields if f.name not in DATE_KEYS])


def evolve_table(spark: SparkSession, table: str, df: DataFrame) -> list[str]:
    """Add to ``table`` every column of ``df`` it lacks (names compared ignoring case).

    Added columns read NULL in partitions written before. Returns the added names.
    """
    existing = {f.name.lower() for f in spark.table(table).schema.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in existing]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def conform_to_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types, then the date keys.

    Columns the batch lacks become NULL; columns the table lacks are dropped.
    """
    cols = conformed_columns(df, schema, keep_extra=False)
    return df.select(*cols, *[F.col(k).cast("int").alias(k) for k in DATE_KEYS])


# Partitions added to the catalog by one statement.
DAYS_PER_STATEMENT = 500


def _key(v) -> str:
    """A date key as written in a partition spec; NULL names the default partition."""
    return "NULL" if v is None else str(int(v))


def register_partitions(spark: SparkSession, table: str, days: Iterable[tuple] | None) -> None:
    """Make written partitions visible to SQL readers of ``table``.

    Known days are added one by one, which touches only those partitions; NULL keys name the
    default partition. Without known days the table's partition folders are listed instead.
    """
    if days is None:
        spark.catalog.recoverPartitions(table)
    else:
        days = iter(days)
        while chunk := list(islice(days, DAYS_PER_STATEMENT)):
            specs = " ".join(f"PARTITION (year={_key(y)}, month={_key(m)}, day={_key(d)})" for y, m, d in chunk)
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(table)


def unregister_partitions(spark: SparkSession, table: str, days: Iterable[tuple]) -> None:
    """Take days out of an external table, so that SQL readers no longer see them. Their files stay
    until the day is written again; days that the table lacks are no error."""
    days = iter(days)
    while chunk := list(islice(days, DAYS_PER_STATEMENT)):
        specs = ", ".join(f"PARTITION (year={_key(y)}, month={_key(m)}, day={_key(d)})" for y, m, d in chunk)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(table)


def days_in(df: DataFrame) -> Iterator[tuple]:
    """The distinct date keys of ``df``, fetched one partition at a time."""
    return map(tuple, df.select(*DATE_KEYS).distinct().toLocalIterator())


def write_partitioned(
    spark: SparkSession, df: DataFrame, table: str, mode: str = REPLACE_DAYS, days: Iterable[tuple] | None = None
) -> None:
    """Write cleaned rows to the date-partitioned ``table``.

    ``replace_days`` replaces exactly the ``year, month, day`` partitions present in ``df``
    (NULL keys included) and leaves every other partition in place; ``append`` only adds files.
    The table first gains any column of ``df`` it lacks. ``days``, when the caller knows them,
    are the date keys present in ``df``; otherwise they are read from ``df`` after the write.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, got {mode!r}")
    evolve_table(spark, table, df.drop(*DATE_KEYS))
    rows = conform_to_table(df, data_schema(spark, table)).hint("rebalance", *DATE_KEYS)
    writer = rows.write.partitionBy(*DATE_KEYS)
    location = table_location(spark, table)
    if mode == REPLACE_DAYS:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
    else:
        writer.mode("append").parquet(location)
    register_partitions(spark, table, days if days is not None else days_in(df))


def read_published(spark: SparkSession, table: str, day=None) -> DataFrame:
    """Read a published table, only the partition of ``day`` when given.

    ``day`` is a date or ``(year, month, day)`` parts; the test on partition columns prunes the
    other partitions before any file is listed or read.
    """
    df = spark.table(table)
    if day is None:
        return df
    if not hasattr(day, "year"):
        day = parse_day(*day)
    return df.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
